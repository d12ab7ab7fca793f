"""Detect exact and near-duplicate passages across documents using collinear chaining.

1. Use every word k-mer of each document as a *seed* and join it to its first occurrence in the corpus. This keeps
   the number of comparisons linear, rather than quadratic, in the number of documents that contain a passage.
2. Chain the matches between a document and an earlier one using a Fenwick tree.
3. Align each chain word by word and extend it at both ends.
4. The seeds of a passage can point to several earlier documents that each contain only part of it. Wherever that
   may have happened, run a second join with every ``min_words``-gram as a seed.
5. Such partial matches can also mask edited copies. Among the seeds not yet covered by a passage, pair those one
   passage length apart into a *bracket*, which is too wide for a short partial match to contain. Align the document
   with the first document containing each bracket and, for seeds still uncovered, with every earlier one that also
   shares enough of the words in between. Only that check, a few bit operations, runs on all pairs of documents
   that share a bracket.

After removal, no sequence of ``min_words`` words remains intact in two documents, and its first occurrence is kept.
An edited copy always retains several seeds, since one edit invalidates at most ``seed_words`` of them.

Text is split on ASCII whitespace, with A-Z lowercased; null text has no words. Repeats within a single document are
ignored. Documents are ordered by ascending ``doc_id``, nulls last, and a duplicate row counts as a later copy.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.alignment import ChainAligner
from wordtide.llm.arrays import changes, expand_indices, group_bounds, merge_spans
from wordtide.llm.batches import map_batches, map_groups, nest, columns_to_numpy, unnest
from wordtide.llm.brackets import Brackets
from wordtide.llm.chaining import chains
from wordtide.llm.corpus import Corpus, DocumentResults
from wordtide.llm.matching import Matches, find_similar_rows
from wordtide.llm.seeds import SEEDS_SCHEMA, SharedSeeds, filter_seeds_by_spans
from wordtide.llm.spans import SPANS_TYPE, covered, remove_spans
from wordtide.llm.words import tokenize_whitespace, unpack_sequences
from wordtide.operators.joins import lookup_join
from wordtide.storage import stored, materialize_with_cleanup, temporary_tables

_PASSAGES_SCHEMA = "key long, source long, start int, end int, source_start int, source_end int, edits int"
_CHAINS_TYPE = "array<struct<source: long, x: int, x_end: int, y: int, y_end: int, anchors: array<array<int>>>>"

# Maximum number of words an alignment may extend past either end of its chain.
_MARGIN = 96


@dataclass(frozen=True)
class RepeatedPassages:
    """Finds passages of at least ``min_words`` words that match an earlier document with at least ``min_identity``.

    Every k-mer of ``seed_words`` words is a seed. A chain is penalized by ``gap_cost`` per skipped word, and is split
    where the words between two matches differ by more than ``max_gap_edits`` edits.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 4
    gap_cost: float = 0.05
    max_gap_edits: int = 10

    def __post_init__(self) -> None:
        if self.seed_words < 1 or self._least_seeds < 2:
            raise ValueError(
                "need seed_words so small that two seeds survive in min_words words at min_identity"
            )

    @property
    def _least_seeds(self) -> int:
        """Minimum number of seeds a passage shares with its source, regardless of where the edits are."""
        max_lost_seeds = self.seed_words * (1 - self.min_identity) * self.min_words
        return self.min_words - self.seed_words + 1 - math.floor(max_lost_seeds + 1e-9)

    def find(self, docs: DataFrame) -> DataFrame:
        """Return one row per repeated passage. Passages in the same document may overlap.

        Words ``start`` to ``end`` of ``doc_id`` match words ``source_start`` to ``source_end`` of the earlier
        ``source_doc_id`` with ``edits`` edits. Word offsets are zero-based and end-exclusive.
        """
        corpus = Corpus(docs)
        keyed_passages = materialize_with_cleanup(
            docs.sparkSession, lambda: self._passages(corpus)
        )
        passages = corpus.with_ids(keyed_passages, doc_id="key", source_doc_id="source")
        return passages.select(
            "doc_id",
            "start",
            "end",
            "source_doc_id",
            "source_start",
            "source_end",
            "edits",
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove repeated passages, preserving all columns. Documents that lose all their words are dropped."""
        corpus = Corpus(docs)
        with temporary_tables(docs.sparkSession):
            docs_with_spans = DocumentResults(
                _spans_by_key(self._passages(corpus))
            ).join(corpus.rows, "left")
        has_spans = F.col("spans").isNotNull()
        cleaned_text = F.arrow_udf(_remove_word_spans, "string").asNondeterministic()(
            F.when(has_spans, F.col("text")), "spans"
        )
        # The UDF is marked nondeterministic so that the filter does not evaluate it a second time.
        cleaned_docs = docs_with_spans.withColumn("rest", cleaned_text).filter(
            ~has_spans | F.col("rest").rlike(r"\S")
        )
        row = F.col("row").withField(
            "text", F.when(has_spans, F.col("rest")).otherwise(F.col("row.text"))
        )
        return cleaned_docs.select(row.alias("row")).select("row.*")

    def _passages(self, corpus: Corpus) -> DataFrame:
        shared_seeds = SharedSeeds(corpus.texts, self.seed_words)
        candidates = stored(
            shared_seeds.map_documents(
                self._leads,
                f"key long, chains {_CHAINS_TYPE}, doubts {SPANS_TYPE}, open {SPANS_TYPE}",
            )
        )
        passages = materialize_with_cleanup(
            candidates.sparkSession, lambda: self._evident(corpus, candidates)
        )
        return self._with_hidden(
            corpus, shared_seeds, candidates.filter(F.size("open") > 0), passages
        )

    def _evident(self, corpus: Corpus, candidates: DataFrame) -> DataFrame:
        """Find passages whose source has the first occurrence of their seeds or of their ``min_words``-grams."""
        chains_df = candidates.select("key", F.inline("chains"))
        ambiguous = candidates.filter(F.size("doubts") > 0).select("key", "doubts")
        words = _tokenize_documents(
            corpus,
            ambiguous.select("key").union(
                chains_df.select(F.explode(F.array("key", "source")))
            ),
        )
        aligned = self._aligned(chains_df, words)

        ambiguous_docs = ambiguous.join(words, "key").join(
            _spans_by_key(aligned), "key", "left"
        )
        ngrams = stored(map_batches(ambiguous_docs, self._whole_runs, SEEDS_SCHEMA))
        return aligned.union(
            map_groups(
                _with_first_occurrence(ngrams),
                ["key"],
                self._exact_passages,
                _PASSAGES_SCHEMA,
            )
        )

    def _aligned(self, chains_df: DataFrame, words: DataFrame) -> DataFrame:
        # Join sources first to avoid skew: a source may have many copies, which should not all align in one partition.
        source_slice = _slice_packed_words("y", "y_end").alias("b")
        sources, targets = (
            _join_for_keys(chains_df.select(name), words) for name in ("source", "key")
        )
        with_source = chains_df.join(sources.toDF("source", "words"), "source").select(
            *chains_df.columns, source_slice
        )
        pairs = with_source.join(targets, "key").select(
            *with_source.columns, _slice_packed_words("x", "x_end").alias("a")
        )
        return stored(map_batches(pairs, self._align, _PASSAGES_SCHEMA))

    def _with_hidden(
        self,
        corpus: Corpus,
        shared_seeds: SharedSeeds,
        candidates: DataFrame,
        passages: DataFrame,
    ) -> DataFrame:
        """Add passages whose source does not have the first occurrence of their seeds."""
        unresolved = self._unexplained(candidates, passages)
        if unresolved.isEmpty():
            return passages
        brackets = Brackets(
            self.min_words,
            self.min_identity,
            self.seed_words,
            self._seed_gap,
            self.max_gap_edits,
        )
        unresolved_seeds = stored(
            filter_seeds_by_spans(
                _join_for_keys(
                    unresolved.select("key"), unresolved, shared_seeds.lists
                ),
                "open",
            )
        )
        occurrences = shared_seeds.occurrences(unresolved_seeds)
        bracket_docs = brackets.shared(
            unresolved_seeds, occurrences, shared_seeds.words
        )
        first_pairs = stored(
            bracket_docs.filter("asking")
            .select("key", F.col("first").alias("source"))
            .distinct()
        )
        words = _tokenize_documents(
            corpus, bracket_docs.select("key").union(first_pairs.select("source"))
        )
        resolved = self._compared(first_pairs, unresolved, words)

        unresolved = self._unexplained(unresolved, resolved)
        target_brackets = bracket_docs.filter(
            F.col("asking") & (F.col("second") < F.col("key"))
        ).select("key", "bracket")
        source_brackets = bracket_docs.filter(~F.col("asking")).select(
            F.col("key").alias("source"), "bracket"
        )
        targets = _join_for_keys(
            target_brackets.select("key"), unresolved, unresolved_seeds, words
        )
        candidate_pairs = brackets.partners(
            target_brackets,
            targets,
            source_brackets,
            _join_for_keys(source_brackets.select("source"), occurrences, words),
        )
        # Materialize the pairs first; otherwise Spark joins them before deduplicating, once per bracket.
        remaining_pairs = stored(
            stored(candidate_pairs).join(first_pairs, ["key", "source"], "left_anti")
        )
        return passages.union(resolved).union(
            self._compared(remaining_pairs, unresolved, words)
        )

    def _unexplained(self, candidates: DataFrame, passages: DataFrame) -> DataFrame:
        """Return documents with enough unresolved (``open``) seeds outside ``passages`` to form another passage."""
        with_spans = candidates.select("key", "open").join(
            _spans_by_key(passages), "key", "left"
        )
        return stored(
            map_batches(with_spans, self._still_open, f"key long, open {SPANS_TYPE}")
        )

    def _compared(
        self, pairs: DataFrame, unresolved: DataFrame, words: DataFrame
    ) -> DataFrame:
        """Find passages for each (``key``, ``source``) pair using all the unresolved seeds they share."""
        targets = _join_for_keys(pairs.select("key"), unresolved, words)
        sources = _join_for_keys(pairs.select("source"), words).toDF(
            "source", "source_words"
        )
        with_source = pairs.join(sources.hint("merge"), "source")
        return stored(
            map_batches(
                with_source.join(targets.hint("merge"), "key"),
                self._compare,
                _PASSAGES_SCHEMA,
            )
        )

    @property
    def _seed_gap(self) -> int:
        """Maximum distance between the starts of consecutive seeds before a chain is split."""
        return self.seed_words * (self.max_gap_edits + 1)

    def _in_stretches(
        self,
        row: np.ndarray,
        position: np.ndarray,
        match_counts: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return a mask of the seeds in clusters long and dense enough for a passage. Seeds must be in text order."""
        group_start, group_end = group_bounds(
            changes(row) | (np.diff(position, prepend=0) > self._seed_gap)
        )
        length = position[group_end - 1] + self.seed_words - position[group_start]
        count = (
            group_end - group_start
            if match_counts is None
            else np.add.reduceat(match_counts, group_start)
        )
        return np.repeat(
            (length >= self.min_words) & (count >= self._least_seeds),
            group_end - group_start,
        )

    def _open_spans(
        self, row: np.ndarray, position: np.ndarray, num_rows: int
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return the rows with qualifying seed clusters and, for every row, the spans in which those seeds start."""
        in_cluster = self._in_stretches(row, position)
        row, start, end = merge_spans(
            row[in_cluster], position[in_cluster], position[in_cluster] + 1
        )
        return np.unique(row), nest(row, num_rows, start=start, end=end)

    def _still_open(self, batch: pa.RecordBatch) -> tuple:
        def pack_span_bounds(column: str) -> list[np.ndarray]:
            row, spans = unnest(batch[column])
            return [
                np.sort((row << 32) + bound)
                for bound in columns_to_numpy(spans, "start", "end")
            ]

        (start, end), (passage_starts, passage_ends) = pack_span_bounds(
            "open"
        ), pack_span_bounds("spans")
        span, offset = expand_indices(end - start)
        positions = start[span] + offset
        is_uncovered = np.searchsorted(
            passage_starts, positions, "right"
        ) == np.searchsorted(passage_ends, positions + self.seed_words)
        rows, spans = self._open_spans(
            *np.divmod(positions[is_uncovered], 1 << 32), len(batch)
        )
        return batch["key"].take(rows), spans.take(rows)

    def _open_seeds(self, targets: pa.RecordBatch) -> np.ndarray:
        ngrams = unpack_sequences(targets["words"]).grams(self.seed_words)
        return ngrams.hashes[covered(ngrams.offsets, targets["open"])]

    def _compare(self, pairs: pa.RecordBatch) -> np.ndarray:
        target_words = unpack_sequences(pairs["words"])
        source_words = unpack_sequences(pairs["source_words"])
        ngrams = target_words.grams(self.seed_words)
        matches = Matches(ngrams, source_words.grams(self.seed_words))
        indices = np.flatnonzero(
            covered(ngrams.offsets, pairs["open"]) & (matches.counts > 0)
        )
        indices = indices[
            self._in_stretches(
                matches.row[indices], matches.position[indices], matches.counts[indices]
            )
        ]
        seed_offsets = (
            target_words.offsets[matches.row[indices]] + matches.position[indices]
        )
        similar_rows = find_similar_rows(
            target_words, source_words, seed_offsets, self.min_words, self.min_identity
        )
        rows, *starts, seed_counts = matches.runs(
            indices[np.isin(matches.row[indices], similar_rows)]
        )
        candidate_chains = self._chains(
            1, rows, rows, *starts, seed_counts + self.seed_words - 1
        )
        key, source = columns_to_numpy(pairs, "key", "source")
        return self._alignments(
            (
                key[row],
                source[row],
                x,
                y,
                anchors,
                target_words[row][x:x_end],
                source_words[row][y:y_end],
            )
            for row, (_, x, x_end, y, y_end, anchors) in candidate_chains
        )

    def _leads(self, hits: pa.RecordBatch) -> list:
        """Return each document's chains, ambiguous spans and unresolved seeds (seen in earlier documents), if any."""
        hits = hits.sort_by([("key", "ascending"), ("position", "ascending")])
        doc_key, position, source = columns_to_numpy(hits, "key", "position", "source")
        keys = doc_key[changes(doc_key)]
        row = np.cumsum(changes(doc_key)) - 1
        chains_by_key: dict[int, list] = {key: [] for key in keys.tolist()}
        for key, chain in self._chains(
            self._least_seeds, *_merge_hits_into_anchors(hits, self.seed_words)
        ):
            chains_by_key[key].append(chain)
        ambiguous_rows, start, end = self._doubts(hits, row)
        ambiguous_spans = nest(ambiguous_rows, len(keys), start=start, end=end)
        unresolved_rows, spans = self._open_spans(
            row[doc_key != source], position[doc_key != source], len(keys)
        )
        selected = np.union1d(
            np.union1d(ambiguous_rows, unresolved_rows),
            np.flatnonzero(list(map(len, chains_by_key.values()))),
        )
        return [
            keys[selected],
            [chains_by_key[key] for key in keys[selected].tolist()],
            ambiguous_spans.take(selected),
            spans.take(selected),
        ]

    def _chains(
        self, min_seeds: int, key: np.ndarray, source: np.ndarray, *columns: np.ndarray
    ) -> Iterator[tuple]:
        """Yield chains of at least ``min_seeds`` seeds, with anchors relative to the start of the padded range."""
        anchors = np.column_stack(columns)
        seed_overlap = self.seed_words - 1
        group_start, group_end = group_bounds(changes(key, source))
        has_min_seeds = (
            np.add.reduceat(anchors[:, 2] - seed_overlap, group_start) >= min_seeds
        )
        for start, end in zip(
            group_start[has_min_seeds].tolist(),
            group_end[has_min_seeds].tolist(),
            strict=True,
        ):
            for chain in chains(anchors[start:end].tolist(), self.gap_cost):
                if sum(length - seed_overlap for _, _, length in chain) >= min_seeds:
                    x, y = (max(position - _MARGIN, 0) for position in chain[0][:2])
                    x_end, y_end = (
                        position + chain[-1][2] + _MARGIN for position in chain[-1][:2]
                    )
                    relative_anchors = [
                        (anchor_x - x, anchor_y - y, length)
                        for anchor_x, anchor_y, length in chain
                    ]
                    yield int(key[start]), (
                        int(source[start]),
                        x,
                        x_end,
                        y,
                        y_end,
                        relative_anchors,
                    )

    def _doubts(
        self, hits: pa.RecordBatch, row: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ambiguous spans, where a duplicate ``min_words``-gram may start.

        An n-gram qualifies if all its seeds are shared and at least one of them first occurs elsewhere.
        """
        key, position, source, source_position = columns_to_numpy(
            hits, "key", "position", "source", "source_position"
        )
        is_run_start = changes(key) | (np.diff(position, prepend=0) > 1)
        (run_start, run_end), run_id = (
            group_bounds(is_run_start),
            np.cumsum(is_run_start) - 1,
        )
        last_seed_offset = self.min_words - self.seed_words
        start = np.maximum(position - last_seed_offset, position[run_start][run_id])
        end = np.minimum(position, position[run_end - 1][run_id] - last_seed_offset) + 1
        is_ambiguous = (start < end) & ((source != key) | (source_position != position))
        return merge_spans(row[is_ambiguous], start[is_ambiguous], end[is_ambiguous])

    def _align(self, batch: pa.RecordBatch) -> np.ndarray:
        target_words = unpack_sequences(batch["a"])
        source_words = unpack_sequences(batch["b"])
        candidate_chains = batch.select(
            ["key", "source", "x", "y", "anchors"]
        ).to_pylist()
        return self._alignments(
            (*chain.values(), target_words[row], source_words[row])
            for row, chain in enumerate(candidate_chains)
        )

    def _alignments(self, candidate_chains: Iterable[tuple]) -> np.ndarray:
        """Align chains into passages. Each chain includes the target and source words starting at ``x`` and ``y``."""
        aligner = ChainAligner(self.min_identity, self.max_gap_edits)
        passages = []
        for key, source, x, y, anchors, target_words, source_words in candidate_chains:
            for match in aligner.align(
                target_words.tolist(), source_words.tolist(), anchors
            ):
                if match.end - match.start >= self.min_words:
                    bounds = (
                        x + match.start,
                        x + match.end,
                        y + match.other_start,
                        y + match.other_end,
                    )
                    passages.append((key, source, *bounds, match.edits))
        return np.array(passages, np.int64).reshape(-1, 7).T

    def _whole_runs(self, batch: pa.RecordBatch) -> tuple:
        """Return a seed for each ambiguous ``min_words``-gram that does not overlap a known passage."""
        ngrams = unpack_sequences(batch["words"]).grams(self.min_words)
        overlaps_passage = covered(ngrams.offsets, batch["spans"], self.min_words - 1)
        indices = np.flatnonzero(
            covered(ngrams.offsets, batch["doubts"]) & ~overlaps_passage
        )
        row = np.searchsorted(ngrams.offsets, indices, "right") - 1
        return (
            batch["key"].take(row),
            indices - ngrams.offsets[row],
            ngrams.hashes[indices].view(np.int64),
        )

    def _exact_passages(self, hits: pa.RecordBatch) -> list:
        """Convert exact matches to passages. Periodic text produces a new match at every word, so among matches that
        start close together, keep only the first and the one that ends last, which together cover the rest.
        """
        key, source, x, y, length = _merge_hits_into_anchors(hits, self.min_words)
        bucket = x // self.min_words
        orders = np.lexsort((x, bucket, key)), np.lexsort((-x - length, bucket, key))
        selected = np.union1d(
            *(order[changes(key[order], bucket[order])] for order in orders)
        )
        return [
            column[selected]
            for column in (
                key,
                source,
                x,
                x + length,
                y,
                y + length,
                np.zeros_like(length),
            )
        ]


def _with_first_occurrence(seeds: DataFrame) -> DataFrame:
    """Keep seeds found in multiple documents, adding their first occurrence as ``source`` and ``source_position``."""
    # Pack key and position into one number so Spark can use a hash aggregation. A struct would require a sort.
    packed_position = F.col("key").cast("decimal(19, 0)") * (1 << 32) + F.col(
        "position"
    )
    first_occurrence = F.min("key").alias("source"), F.pmod(
        F.min(packed_position), F.lit(1 << 32)
    ).cast("int").alias("source_position")
    seed_sources = seeds.groupBy("seed").agg(
        *first_occurrence, F.max("key").alias("last")
    )
    return stored(
        lookup_join(
            seeds, stored(seed_sources.filter("source != last").drop("last")), ["seed"]
        )
    )


def _merge_hits_into_anchors(
    hits: pa.RecordBatch, seed_length: int
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent matches on each diagonal of a document pair into (key, source, x, y, length)."""
    key, source, x, y = columns_to_numpy(
        hits, "key", "source", "position", "source_position"
    )
    order = np.lexsort((x, x - y, source, key))
    order = order[key[order] != source[order]]
    key = key[order]
    source = source[order]
    x = x[order]
    y = y[order]
    start, end = group_bounds(
        changes(key, source, x - y) | (np.diff(x, prepend=0) > seed_length)
    )
    return (
        key[start],
        source[start],
        x[start],
        y[start],
        x[end - 1] - x[start] + seed_length,
    )


def _join_for_keys(keys: DataFrame, *tables: DataFrame) -> DataFrame:
    """Join tables with one row per ``key``, filtering to ``keys`` first to avoid shuffling other documents."""
    key_filter = DocumentResults(keys.toDF("key").distinct())
    return reduce(
        lambda left, right: left.join(right, "key"), map(key_filter.join, tables)
    )


def _tokenize_documents(corpus: Corpus, keys: DataFrame) -> DataFrame:
    return stored(
        map_batches(
            _join_for_keys(keys, corpus.texts), _pack_words, "key long, words binary"
        )
    )


def _pack_words(batch: pa.RecordBatch) -> tuple:
    return batch["key"], tokenize_whitespace(batch["text"]).packed()


def _slice_packed_words(start_col: str, end_col: str) -> Column:
    return F.substring(
        "words", 4 * F.col(start_col) + 1, 4 * (F.col(end_col) - F.col(start_col))
    )


def _spans_by_key(passages: DataFrame) -> DataFrame:
    return passages.groupBy("key").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove word spans from the texts, keeping the surrounding whitespace so that words are not concatenated."""
    cleaned_chunks = []
    for offset in range(0, len(texts), 256):
        chunk, (row, chunk_spans) = texts[offset : offset + 256], unnest(
            spans[offset : offset + 256]
        )
        words = tokenize_whitespace(chunk)
        row, start, end = merge_spans(
            row, *columns_to_numpy(chunk_spans, "start", "end")
        )
        word_offset = words.offsets[row]
        cleaned_chunks.append(
            remove_spans(
                chunk,
                row,
                words.starts[word_offset + start],
                words.ends[word_offset + end - 1],
            )
        )
    return (
        pa.chunked_array(cleaned_chunks, pa.large_binary())
        .combine_chunks()
        .cast(pa.string())
    )
