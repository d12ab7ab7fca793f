"""Find word k-mers (*seeds*) shared by multiple documents and join each to its first occurrence.

A *hit* maps a ``key`` and ``position`` to a ``source`` and ``source_position``. Copied text produces one hit per word,
so hits on the same diagonal within a *cell* of 64 source words are encoded as a *strip*: the first hit plus a bitmask.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.arrays import (
    changes,
    expand_indices,
    group_bounds,
    group_min,
    mix64,
    lengths_to_offsets,
    salt_hashes,
)
from wordtide.llm.batches import BatchFunction, map_batches, map_partitions, split_batch
from wordtide.llm.parcels import (
    PARCEL_SCHEMA,
    map_buckets,
    pack,
    unpack,
    serialize_records,
)
from wordtide.llm.spans import in_spans
from wordtide.llm.words import tokenize_whitespace
from wordtide.settings import ROWS_PER_CHUNK
from wordtide.storage import stored, materialize_with_cleanup

SEEDS_SCHEMA = "key long, position int, seed long"
# A *seed list* stores the ``count`` hits of one document.
_SEED_LISTS_SCHEMA = "key long, count long, strips binary"

# Binary record layouts: a seed with its key and position, a hit, a hit with its mask, and a cell with its mask.
_OCCURRENCE = "Qqi"
_HIT = "qiqi"
_STRIP = "qiqiQ"
_CELL = "QQ"
_CELL_WORDS = 64
_HITS_PER_BATCH = 1 << 17
# Seeds take several times as much space as the text, so they are joined sequentially in this many slices.
_NUM_SLICES = 2
_BYTES_PER_WORD = 6
# Input batch size for packing records, large enough to fill parcels even when there are many buckets.
_PACK_BATCH_BYTES = 8 << 20


class SharedSeeds:
    """Shared seeds, computed eagerly from ``key`` and ``text``. A seed is a hashed k-mer of ``size`` packed words.

    ``lists`` holds the seed list of each document with a shared seed, and ``words`` is the estimated corpus word count.
    """

    def __init__(self, texts: DataFrame, size: int):
        self.words = (
            texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        ) // _BYTES_PER_WORD
        self._buckets = (
            self.words // (_NUM_SLICES * ROWS_PER_CHUNK.get(texts.sparkSession)) + 1
        )
        slices = (
            _parcels(texts, partial(_pack_occurrences, size, slice_id, self._buckets))
            for slice_id in range(_NUM_SLICES)
        )
        self.lists = self._listed(
            [map_buckets(seeds, _find_hits, PARCEL_SCHEMA) for seeds in slices], _HIT
        )

    def map_documents(self, func: BatchFunction, schema: str) -> DataFrame:
        """Apply ``func`` to the ``key``, ``position``, ``source`` and ``source_position`` of whole documents."""

        def apply_to_hits(lists: pa.RecordBatch) -> Sequence:
            return func(
                pa.record_batch(
                    _decode_hits(lists),
                    ["key", "position", "source", "source_position"],
                )
            )

        return map_seed_lists(self.lists, apply_to_hits, schema)

    def occurrences(self, lists: DataFrame) -> DataFrame:
        """Materialize seed lists containing every occurrence of the seeds in ``lists``."""
        cell_masks = _parcels(lists, partial(_pack_cell_masks, self._buckets))
        all_strips = _parcels(self.lists, partial(_bucket_by_cell, self._buckets))
        return self._listed(
            [map_buckets(cell_masks.union(all_strips), _filter_strips, PARCEL_SCHEMA)],
            _STRIP,
        )

    def _listed(self, slices: list[DataFrame], layout: str) -> DataFrame:
        """Group packed hits or strips by document. Only the resulting seed lists remain on disk."""

        def group_by_document() -> DataFrame:
            parcels = reduce(DataFrame.union, map(stored, slices))
            bucketed = _parcels(
                parcels, partial(_bucket_by_document, layout, self._buckets)
            )
            return map_buckets(
                bucketed, partial(_collect_seed_lists, layout), _SEED_LISTS_SCHEMA
            )

        return materialize_with_cleanup(slices[0].sparkSession, group_by_document)


def map_seed_lists(lists: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``func`` to small batches of seed lists."""
    return map_partitions(
        lists,
        lambda batches: map(func, batch_seed_lists(batches, _HITS_PER_BATCH)),
        schema,
    )


def batch_seed_lists(
    batches: Iterator[pa.RecordBatch], hits_per_batch: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of seed lists with fewer than ``hits_per_batch`` hits, not counting each batch's last list."""
    for batch in batches:
        for start, end in zip(
            *group_bounds(
                changes(
                    lengths_to_offsets(batch["count"].to_numpy())[:-1] // hits_per_batch
                )
            ),
            strict=True
        ):
            yield batch[start:end]


def filter_seeds_by_spans(lists: DataFrame, spans_col: str) -> DataFrame:
    """Filter each seed list to the seeds that start inside one of its spans in ``spans_col``."""

    def filter_batch(batch: pa.RecordBatch) -> tuple:
        key, position, *_ = hits = _decode_hits(batch)
        is_in_span = in_spans(np.cumsum(changes(key)) - 1, position, batch[spans_col])
        return _build_seed_lists(
            _encode_strips(*(column[is_in_span] for column in hits))
        )

    return map_seed_lists(lists, filter_batch, _SEED_LISTS_SCHEMA)


def unpack_seeds(lists: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each seed's row, position and ID (a hash of its first occurrence), in text order."""
    key, position, source, source_position = _decode_hits(lists)
    row = np.cumsum(changes(key)) - 1
    order = np.argsort((row << 32) + position, kind="stable")
    return row, position[order], _hashed(source, source_position)[order]


def _parcels(df: DataFrame, func: BatchFunction) -> DataFrame:
    return map_batches(df, func, PARCEL_SCHEMA, _PACK_BATCH_BYTES)


def _bucket(seed: np.ndarray, buckets: int) -> np.ndarray:
    return seed % (_NUM_SLICES * buckets)


def _hashed(*columns: np.ndarray) -> np.ndarray:
    return reduce(
        lambda acc, column: mix64(salt_hashes(acc, column.astype(np.int64))), columns
    )


def _find_first_and_last_docs(
    seed: np.ndarray, key: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Factorize the seeds and return the codes, the unique seeds, and each one's minimum and maximum document key."""
    codes, uniques = pd.factorize(seed)
    return (
        codes,
        uniques,
        group_min(codes, key, len(uniques)),
        ~group_min(codes, ~key, len(uniques)),
    )


def _pack_occurrences(
    size: int, slice_id: int, buckets: int, texts: pa.RecordBatch
) -> tuple:
    """Pack every k-mer in this slice.

    However frequent a seed is, only occurrences in its first and last document within the batch are marked early.
    """

    def extract_kmers(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        kmers = tokenize_whitespace(batch["text"]).narrowed().grams(size)
        row, position = expand_indices(kmers.lengths)
        indices = np.flatnonzero(kmers.hashes % _NUM_SLICES == slice_id)
        return (
            kmers.hashes[indices],
            batch["key"].to_numpy()[row[indices]],
            position[indices],
        )

    seed, key, position = map(
        np.concatenate, zip(*map(extract_kmers, split_batch(texts)), strict=True)
    )
    codes, _, first_key, last_key = _find_first_and_last_docs(seed, key)
    is_late = (first_key[codes] < key) & (key < last_key[codes])
    return pack(_bucket(seed, buckets), (seed, key, position), _OCCURRENCE, is_late)


def _find_hits(early: list[bytes], late: Iterator[list[bytes]]) -> Iterator[tuple]:
    seed, key, position = early_records = unpack(early, _OCCURRENCE)
    codes, uniques, source, last_key = _find_first_and_last_docs(seed, key)
    in_source = key == source[codes]
    source_position = group_min(codes[in_source], position[in_source], len(uniques))
    is_shared = source != last_key
    shared_seeds = pd.Index(uniques[is_shared])
    source = source[is_shared]
    source_position = source_position[is_shared]
    for seed, key, position in chain(
        [early_records], (unpack(parcels, _OCCURRENCE) for parcels in late)
    ):
        codes = shared_seeds.get_indexer(seed)
        indices = np.flatnonzero(codes >= 0)
        hits = (
            key[indices],
            position[indices],
            source[codes[indices]],
            source_position[codes[indices]],
        )
        yield pack(np.zeros_like(indices), hits, _HIT)


def _bucket_by_document(layout: str, buckets: int, parcels: pa.RecordBatch) -> tuple:
    key, *rest = unpack(parcels["records"].to_pylist(), layout)
    return pack(mix64(key.view(np.uint64)) % buckets, (key, *rest), layout)


def _collect_seed_lists(
    layout: str, parcels: list[bytes], _: Iterator
) -> Iterator[tuple]:
    records = unpack(parcels, layout)
    yield _build_seed_lists(_encode_strips(*records) if layout == _HIT else records)


def _encode_strips(
    key: np.ndarray,
    position: np.ndarray,
    source: np.ndarray,
    source_position: np.ndarray,
) -> list[np.ndarray]:
    """Encode each strip as its first hit and a mask in which bit n marks a hit n words later in both documents."""
    codes, uniques = pd.factorize(
        _hashed(key, position - source_position, source, source_position // _CELL_WORDS)
    )
    offset = position - group_min(codes, position, len(uniques))[codes]
    mask = np.zeros(len(uniques), np.uint64)
    np.add.at(mask, codes, np.uint64(1) << offset.astype(np.uint64))
    first = np.flatnonzero(offset == 0)
    return [
        key[first],
        position[first],
        source[first],
        source_position[first],
        mask[codes[first]],
    ]


def _bits(mask: np.ndarray) -> np.ndarray:
    return (
        np.unpackbits(mask.astype("<u8").view(np.uint8), bitorder="little")
        .view(bool)
        .reshape(-1, _CELL_WORDS)
    )


def _build_seed_lists(strips: list[np.ndarray]) -> tuple:
    order = np.lexsort((strips[1], strips[0]))
    key, *_, mask = strips = [column[order] for column in strips]
    starts, ends = group_bounds(changes(key))
    return (
        key[starts],
        np.add.reduceat(_bits(mask).sum(axis=1), starts),
        serialize_records(strips, _STRIP, starts, ends),
    )


def _decode_hits(lists: pa.RecordBatch) -> list[np.ndarray]:
    key, position, source, source_position, mask = unpack(
        lists["strips"].to_pylist(), _STRIP
    )
    strip_idx, offset = np.divmod(np.flatnonzero(_bits(mask)), _CELL_WORDS)
    offset = offset.astype(position.dtype)
    return [
        key[strip_idx],
        position[strip_idx] + offset,
        source[strip_idx],
        source_position[strip_idx] + offset,
    ]


def _cells(
    source: np.ndarray, source_position: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each strip's cell hash and its start offset within that cell."""
    return _hashed(source, source_position // _CELL_WORDS), (
        source_position % _CELL_WORDS
    ).astype(np.uint64)


def _merge_cell_masks(
    cell: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(cell)
    starts, _ = group_bounds(changes(cell[order]))
    return cell[order[starts]], np.bitwise_or.reduceat(mask[order], starts)


def _pack_cell_masks(buckets: int, lists: pa.RecordBatch) -> tuple:
    _, _, source, source_position, mask = unpack(lists["strips"].to_pylist(), _STRIP)
    cell, offset = _cells(source, source_position)
    cell, mask = _merge_cell_masks(cell, mask << offset)
    return pack(cell % buckets, (cell, mask), _CELL)


def _bucket_by_cell(buckets: int, lists: pa.RecordBatch) -> tuple:
    _, _, source, source_position, _ = strips = unpack(
        lists["strips"].to_pylist(), _STRIP
    )
    return pack(_cells(source, source_position)[0] % buckets, strips, _STRIP, late=True)


def _filter_strips(early: list[bytes], late: Iterator[list[bytes]]) -> Iterator[tuple]:
    cells, cell_masks = _merge_cell_masks(*unpack(early, _CELL))
    cell_index = pd.Index(cells)
    cell_masks = np.append(cell_masks, np.uint64(0))
    for parcels in late:
        *hits, mask = unpack(parcels, _STRIP)
        cell, offset = _cells(*hits[2:])
        mask &= cell_masks[cell_index.get_indexer(cell)] >> offset
        indices = np.flatnonzero(mask)
        yield pack(
            np.zeros_like(indices),
            [column[indices] for column in (*hits, mask)],
            _STRIP,
        )
