"""Candidate generation using brackets (seed pairs one passage length apart), filtered by sketches of their words."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.arrays import (
    GOLDEN_RATIO_64,
    isin_by_group,
    changes,
    expand_indices,
    group_bounds,
    group_min,
    mix64,
    lengths_to_offsets,
    sliding,
)
from wordtide.llm.batches import map_batches, map_partitions
from wordtide.llm.parcels import PARCEL_SCHEMA, map_buckets, pack, unpack
from wordtide.llm.seeds import batch_seed_lists, unpack_seeds, map_seed_lists
from wordtide.llm.spans import in_spans
from wordtide.llm.words import Sequences, unpack_sequences
from wordtide.settings import ROWS_PER_CHUNK
from wordtide.storage import stored

# A bracket concatenates the upper 32 bits of its left and right seeds.
_HALF_BITS = np.uint64(32)
# Shuffle record layout (bracket, document key, is-copy flag) and the number of records to buffer before packing.
_LAYOUT, _PACKED_AT_ONCE = "qq?", 1 << 19
_SHARED_BRACKETS_SCHEMA = (
    "key long, bracket long, asking boolean, first long, second long"
)
# Number of longs in a sketch's word-occurrence bitmap and in the vocabulary mask that follows it.
_SKETCH_LONGS, _VOCABULARY_LONGS = 8, 4
# Source brackets that start in the same block of this many words share one sketch.
_SOURCE_STEP = 16
# Keep batches small, since every word can start dozens of brackets.
_BATCH_BYTES, _BATCH_SEEDS = 1 << 17, 1 << 15
_SKETCH_BATCH_SIZE = 1024
# Approximate size of a shuffled bracket in words of text, and a minimum slice size so small corpora are not sliced.
_WORDS_PER_BRACKET, _SMALLEST_SLICE = 2, 1 << 22


@dataclass(frozen=True)
class Brackets:
    """Generates and matches brackets for passages whose consecutive seeds start at most ``seed_gap`` words apart.

    *Copies* are seed lists containing the seeds to be paired. *Sources* are seed lists of all their occurrences.
    """

    min_words: int
    min_identity: float
    seed_words: int
    seed_gap: int
    max_gap_edits: int

    def shared(
        self, copies: DataFrame, sources: DataFrame, num_words: int
    ) -> DataFrame:
        """Eagerly compute each shared ``bracket`` per ``key``, with the ``first`` and ``second`` source containing it.

        Copies are flagged ``asking`` and are included if they come after the first source. A source is included if it
        comes after the first source and before at least one copy.

        The fraction of seeds shared by chance grows with corpus size, and the bracket count is quadratic in that
        fraction. The join therefore runs in enough slices to keep each within the size of ``num_words`` words of text.
        """
        sides = (copies, True), (sources, False)
        counts = (
            map_seed_lists(df, partial(self._counted, is_copy), "count long")
            for df, is_copy in sides
        )
        num_brackets = (
            reduce(DataFrame.union, counts).agg(F.sum("count")).first()[0] or 0
        )
        num_slices = (
            num_brackets // max(num_words // _WORDS_PER_BRACKET, _SMALLEST_SLICE) + 1
        )
        num_buckets = (
            num_brackets // (num_slices * ROWS_PER_CHUNK.get(copies.sparkSession)) + 1
        )

        def join_slice(slice_id: int) -> DataFrame:
            pack_slice = partial(self._parcels, slice_id, num_slices, num_buckets)
            packed_dfs = (
                map_partitions(df, partial(pack_slice, is_copy), PARCEL_SCHEMA)
                for df, is_copy in sides
            )
            return stored(
                map_buckets(
                    reduce(DataFrame.union, packed_dfs),
                    _find_shared_brackets,
                    _SHARED_BRACKETS_SCHEMA,
                )
            )

        return reduce(DataFrame.union, map(join_slice, range(num_slices)))

    def partners(
        self,
        copy_brackets: DataFrame,
        copies: DataFrame,
        source_brackets: DataFrame,
        sources: DataFrame,
    ) -> DataFrame:
        """Return candidate pairs of a ``key`` and an earlier ``source`` that share a bracket and enough of its words.

        The seed lists must include their packed ``words``, and the copies must also include their ``open`` spans.

        A sketch sets one bit per word occurrence, so each bit missing from the source implies an edit. Every passage
        has a bracket with at most its proportional share of edits plus half the edits of one gap, because the passage
        can be split at seeds into brackets, two of which may overlap by a gap.

        Repetitive texts can pass this filter on their endpoints alone. However, no chain spans more than
        ``max_gap_edits`` consecutive unmatched words, so the source's vocabulary must also contain a word from a longer
        window of the bracket. Pairs that fail either filter are dropped inside the join and never shuffled.
        """
        indices = range(_SKETCH_LONGS + _VOCABULARY_LONGS)

        def build_sketches(
            brackets: DataFrame, docs: DataFrame, func, base_schema: str, prefix: str
        ) -> DataFrame:
            grouped = (
                brackets.toDF("key", "bracket")
                .groupBy("key")
                .agg(F.collect_list("bracket").alias("brackets"))
            )
            sketch_fields = "".join(f", {prefix}{i} long" for i in indices)
            return map_batches(
                grouped.join(docs, "key"),
                func,
                base_schema + sketch_fields,
                _BATCH_BYTES,
            )

        copy_df = build_sketches(
            copy_brackets,
            copies,
            self._copy_sketches,
            "key long, bracket long, allowed int",
            "own",
        )
        source_df = build_sketches(
            source_brackets,
            sources,
            self._source_sketches,
            "source long, bracket long",
            "other",
        )
        missing_bits = sum(
            F.expr(f"bit_count(own{i} & ~other{i})") for i in range(_SKETCH_LONGS)
        )
        is_candidate = (F.col("source") < F.col("key")) & (
            missing_bits <= F.col("allowed")
        )
        for i in indices[_SKETCH_LONGS:]:
            is_candidate &= F.expr(f"(own{i} & other{i}) != 0")
        return (
            copy_df.join(source_df.hint("merge"), "bracket")
            .where(is_candidate)
            .select("key", "source")
            .distinct()
        )

    def _widths(self, tolerance: float) -> tuple[int, int]:
        """Return the min and max bracket width in words. ``tolerance`` allows for a source's insertions and deletions."""
        return math.floor((1 - tolerance) * self.min_words), math.ceil(
            (1 + tolerance) * (self.min_words + self.seed_gap)
        )

    def _reach(
        self, tolerance: float, row: np.ndarray, position: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each seed in text order, return the first index and the count of the right seeds it can pair with."""
        sort_key = (row << 32) + position
        min_distance, max_distance = (
            width - self.seed_words for width in self._widths(tolerance)
        )
        first = np.searchsorted(sort_key, sort_key + min_distance)
        return (
            first,
            np.searchsorted(sort_key, sort_key + max_distance, "right") - first,
        )

    def _closing(self, is_copy: bool, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return each seed's document key, hash, and range of right seeds (first index and count)."""
        row, position, seed = unpack_seeds(batch)
        return (
            batch["key"].to_numpy()[row],
            seed,
            *self._reach(0 if is_copy else 1 - self.min_identity, row, position),
        )

    def _counted(self, is_copy: bool, batch: pa.RecordBatch) -> list[np.ndarray]:
        *_, count = self._closing(is_copy, batch)
        return [count.sum(keepdims=True)]

    def _parcels(
        self,
        slice_id: int,
        num_slices: int,
        num_buckets: int,
        is_copy: bool,
        batches: Iterator,
    ) -> Iterator[tuple]:
        """Yield this slice's brackets, deduplicated per seed list and packed for the shuffle."""
        pending: list[list[np.ndarray]] = []
        for batch in batch_seed_lists(batches, _BATCH_SEEDS):
            key, seed, first, count = self._closing(is_copy, batch)
            left, _, bracket = _pair_seeds(
                seed, first, count * ((seed >> _HALF_BITS) % num_slices == slice_id)
            )
            pending.append(_distinct_rows(bracket, key[left]))
            if sum(len(keys) for _, keys in pending) >= _PACKED_AT_ONCE:
                yield _pack_brackets(pending, is_copy, num_buckets)
                pending = []
        if pending:
            yield _pack_brackets(pending, is_copy, num_buckets)

    def _located(
        self,
        tolerance: float,
        seeds: tuple,
        seed_mask: np.ndarray | bool,
        brackets: pa.ListArray,
    ) -> tuple:
        """Find all occurrences of each row's ``brackets``, as (row, bracket, left position, right position)."""
        parent_indices = brackets.value_parent_indices().to_numpy()
        targets = brackets.flatten().to_numpy()
        row, position, seed = seeds
        seed_prefixes = targets.view(np.uint32).astype(np.uint64)
        mask = seed_mask & isin_by_group(
            row, seed >> _HALF_BITS, parent_indices.repeat(2), seed_prefixes
        )
        row, position = row[mask], position[mask]
        left, right, bracket = _pair_seeds(
            seed[mask], *self._reach(tolerance, row, position)
        )
        mask = isin_by_group(row[left], bracket, parent_indices, targets)
        return (
            row[left[mask]],
            bracket[mask],
            position[left[mask]],
            position[right[mask]],
        )

    def _copy_sketches(self, copies: pa.RecordBatch) -> list[np.ndarray]:
        words = unpack_sequences(copies["words"])
        seeds = unpack_seeds(copies)
        size = self.seed_words
        row, bracket, left, right = self._located(
            0, seeds, in_spans(*seeds[:2], copies["open"]), copies["brackets"]
        )
        # Adjacent brackets can share a sketch that starts and ends within their seeds, since seeds contain no edits.
        row, bracket, start, end = _distinct_rows(
            row, bracket, left + -left % size, right - right % size + size
        )
        max_edits = (
            (1 - self.min_identity) * (end - start + 2 * (size - 1))
            + self.max_gap_edits / 2
            + 1e-9
        )
        sketches = _sketch_spans(
            words, row, start, end, partial(_window_masks, self.max_gap_edits + 1)
        )
        # Deduplicate to limit join fan-out: periodic text produces the same sketch at many positions on both sides.
        return _distinct_rows(
            copies["key"].to_numpy()[row],
            bracket,
            max_edits.astype(np.int32),
            *sketches,
        )

    def _source_sketches(self, sources: pa.RecordBatch) -> list[np.ndarray]:
        words = unpack_sequences(sources["words"])
        tolerance = 1 - self.min_identity
        row, bracket, left, _ = self._located(
            tolerance, unpack_seeds(sources), True, sources["brackets"]
        )
        row, bracket, start = _distinct_rows(row, bracket, left - left % _SOURCE_STEP)
        end = np.minimum(
            start + _SOURCE_STEP + self._widths(tolerance)[1], words.lengths[row]
        )
        sketches = _sketch_spans(words, row, start, end, _vocabulary_masks)
        return _distinct_rows(sources["key"].to_numpy()[row], bracket, *sketches)


def _pair_seeds(
    seed: np.ndarray, first: np.ndarray, count: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Pair each seed with ``count`` seeds starting at index ``first``, returning both indices and the bracket."""
    left, offset = expand_indices(count)
    right = first[left] + offset
    prefix = seed >> _HALF_BITS
    return left, right, (prefix[left] << _HALF_BITS | prefix[right]).view(np.int64)


def _find_boundary_docs(
    bracket: np.ndarray, key: np.ndarray, is_copy: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Factorize brackets, returning the codes, the unique values, and each one's first two sources and last copy."""
    codes, uniques = pd.factorize(bracket)
    first_source = group_min(codes[~is_copy], key[~is_copy], len(uniques))
    is_later_source = ~is_copy & (key > first_source[codes])
    second_source = group_min(
        codes[is_later_source], key[is_later_source], len(uniques)
    )
    return (
        codes,
        pd.Index(uniques),
        first_source,
        second_source,
        ~group_min(codes[is_copy], ~key[is_copy], len(uniques)),
    )


def _pack_brackets(
    chunks: list[list[np.ndarray]], is_copy: bool, num_buckets: int
) -> tuple:
    """Pack brackets into hash buckets. Only boundary documents are marked early, however frequent a bracket is."""
    bracket, key = map(np.concatenate, zip(*chunks, strict=True))
    records = bracket, key, np.full(len(key), is_copy)
    codes, _, _, second_source, last_copy = _find_boundary_docs(*records)
    late = key < last_copy[codes] if is_copy else key > second_source[codes]
    return pack(mix64(bracket.view(np.uint64)) % num_buckets, records, _LAYOUT, late)


def _find_shared_brackets(
    early: list[bytes], late: Iterator[list[bytes]]
) -> Iterator[tuple]:
    boundary_records = unpack(early, _LAYOUT)
    _, uniques, first_source, second_source, last_copy = _find_boundary_docs(
        *boundary_records
    )
    for bracket, key, is_copy in chain(
        [boundary_records], (unpack(payloads, _LAYOUT) for payloads in late)
    ):
        codes = uniques.get_indexer(bracket)
        idx = np.flatnonzero(
            (first_source[codes] < key) & (is_copy | (key < last_copy[codes]))
        )
        yield key[idx], bracket[idx], is_copy[idx], first_source[
            codes[idx]
        ], second_source[codes[idx]]


def _distinct_rows(*columns: np.ndarray) -> list[np.ndarray]:
    is_run_start = changes(*columns)
    table = pa.table({str(i): column[is_run_start] for i, column in enumerate(columns)})
    return [
        column.to_numpy()
        for column in table.group_by(table.column_names, use_threads=False).aggregate(
            []
        )
    ]


def _sketch_spans(
    words: Sequences,
    row: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    agg_func: Callable,
) -> np.ndarray:
    """Build a sketch for each span as a column of longs, setting one bit per (word, occurrence number) pair.

    The trailing longs come from ``agg_func``, which aggregates per-word masks that have one bit set in each long.
    """
    spans, inverse = np.unique(
        ((words.offsets[row] + start) << 32) + end - start, return_inverse=True
    )
    sketches = np.zeros((len(spans), _SKETCH_LONGS + _VOCABULARY_LONGS), np.int64)
    for batch_start in range(0, len(spans), _SKETCH_BATCH_SIZE):
        span_start, length = np.divmod(
            spans[batch_start : batch_start + _SKETCH_BATCH_SIZE], 1 << 32
        )
        span_idx, position = expand_indices(length)
        hashes = words.hashes[span_start[span_idx] + position]
        sorted_keys = np.sort(span_idx.astype(np.uint64) << _HALF_BITS | hashes)
        starts, ends = group_bounds(changes(sorted_keys))
        occurrence = (sorted_keys << _HALF_BITS) + expand_indices(ends - starts)[
            1
        ].astype(np.uint64) * GOLDEN_RATIO_64
        bits = np.zeros((len(length), 64 * _SKETCH_LONGS), bool)
        bits[span_idx, mix64(occurrence) % bits.shape[1]] = True
        marks = 1 << (
            (hashes.view(np.int64)[:, None] >> 6 * np.arange(_VOCABULARY_LONGS)) & 63
        )
        bitmaps = np.packbits(bits, axis=1).view(np.int64)
        sketches[batch_start : batch_start + len(length)] = np.hstack(
            (bitmaps, agg_func(marks, length))
        )
    return sketches.T[:, inverse]


def _vocabulary_masks(marks: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Return the bitwise OR of all word masks in each span."""
    return np.bitwise_or.reduceat(marks, lengths_to_offsets(length)[:-1])


def _window_masks(width: int, marks: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Return the mask of one window of ``width`` words per span, or all ones if the span is shorter.

    Any window is valid. The most selective ones have few distinct words and contain neither of the span's end words.
    """
    offsets = lengths_to_offsets(length)
    has_window = length >= width
    span_idx, position = expand_indices(np.maximum(length - width + 1, 0))
    windows = sliding(np.bitwise_or, marks, width)[offsets[span_idx] + position]
    has_endpoint = (
        windows & (marks[offsets[:-1]] | marks[offsets[1:] - 1])[span_idx]
    ).all(axis=1)
    bits = np.unpackbits(windows.view(np.uint8), axis=1)
    rank = (
        (has_endpoint * bits.shape[1] + bits.sum(axis=1, dtype=np.uint16)) << 32
    ) + np.arange(len(span_idx))
    best_masks = np.full((len(length), _VOCABULARY_LONGS), -1)
    best_masks[has_window] = windows[
        np.minimum.reduceat(rank, np.flatnonzero(position == 0)) % (1 << 32)
    ]
    return best_masks
