"""Detect benchmark contamination in training documents, including reworded or truncated copies.

1. Use the benchmark items' word n-grams as seeds, excluding boilerplate (such as an instruction) that is shared by
   many items and covers only a small part of the item.
2. Drop nearly all document n-grams before the shuffle with a fixed-size Bloom filter. Join the rest to the seeds and
   count their occurrences across the corpus.
3. Select the passages that contain one of an item's seeds as candidates.
4. Align each candidate with its item using Smith-Waterman. Identical passages without a rare seed are aligned only
   once, so the counts affect performance but never the result.

Case, punctuation and whitespace are ignored. Null texts and items shorter than a seed never match. Benchmark items
are deduplicated, and each document row is evaluated on its own text, regardless of its id.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.llm.alignment import MATCH, smith_waterman
from wordtide.llm.arrays import (
    changes,
    expand_indices,
    group_bounds,
    lengths_to_offsets,
)
from wordtide.llm.batches import (
    to_binary_column,
    flatten_bytes,
    map_batches,
    map_groups,
    columns_to_numpy,
    unnest,
)
from wordtide.llm.corpus import Corpus, DocumentResults, sanitize_text
from wordtide.llm.words import Sequences, tokenize_normalized
from wordtide.storage import stored, temporary_tables

# The Bloom filter uses 8 MiB regardless of the benchmark size.
_BLOOM_FILTER_BITS = 1 << 26
# Each seed sets two bits, indexed by its hash shifted right by these amounts.
_BLOOM_HASH_SHIFTS = (0, 32)


@dataclass(frozen=True)
class Decontaminator:
    """Find and remove documents that contain benchmark items.

    A passage matches an item if its alignment score reaches ``min_similarity`` times the item's self-alignment
    score, or the score of ``min_words`` matching words.

    Seeds are n-grams of ``seed_words`` words. An n-gram that occurs in more than ``max_items`` items is only used as
    a seed for items that have no rarer n-gram, or where such n-grams cover more than ``min_similarity`` of the words
    (enough for a match). A seed is rare if it occurs at most ``rare_count`` times in the corpus; this threshold does
    not affect the results.
    """

    seed_words: int = 4
    max_items: int = 8
    rare_count: int = 1000
    min_similarity: float = 0.5
    min_words: int = 13

    def find(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per match: ``doc_id``, ``item_id``, ``start``, ``end``, ``score`` and ``similarity``.

        ``start`` and ``end`` are word offsets. ``benchmark`` must have ``item_id`` and ``text`` columns.
        """
        corpus = Corpus(docs)
        matches = corpus.with_ids(self._copies(corpus, benchmark), doc_id="key")
        return matches.select(
            "doc_id", "item_id", "start", "end", "score", "similarity"
        )

    def remove(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the documents with no benchmark match, preserving all columns."""
        corpus = Corpus(docs)
        with temporary_tables(docs.sparkSession):
            contaminated = DocumentResults(
                self._copies(corpus, benchmark).select("key").distinct()
            )
        return contaminated.join(corpus.rows, "left_anti").select("row.*")

    def _copies(self, corpus: Corpus, benchmark: DataFrame) -> DataFrame:
        hashed_items = benchmark.select("item_id", sanitize_text()).withColumn(
            "item", F.xxhash64("text")
        )
        items = stored(hashed_items.select("item", "text").distinct())
        seeds = self._seeds(items)

        bloom = _broadcast_bloom_filter(seeds)
        ngrams = map_batches(
            corpus.texts,
            lambda batch: self._sift(batch, bloom),
            "key long, position int, seed long",
        )
        ngrams = stored(ngrams)
        seed_counts = stored(seeds.join(ngrams.groupBy("seed").count(), "seed"))
        schema = "key long, item long, start int, end int, rare boolean"
        passages = map_groups(
            ngrams.join(seed_counts, "seed"), ["key", "item"], self._candidates, schema
        )

        passages_agg = F.collect_list(F.struct("item", "start", "end", "rare")).alias(
            "passages"
        )
        candidates = DocumentResults(passages.groupBy("key").agg(passages_agg)).join(
            corpus.texts
        )
        schema = "key long, item long, origin int, rare boolean, excerpt binary"
        excerpts = stored(map_batches(candidates, _extract_passage_hashes, schema))
        common = excerpts.filter("NOT rare").withColumn(
            "digest", F.unhex(F.sha2("excerpt", 256))
        )
        aligned = stored(
            self._aligned(
                common.dropDuplicates(["item", "digest"]), items, "digest binary"
            )
        )
        repeated = (
            common.select("key", "origin", "item", "digest")
            .join(aligned, ["item", "digest"])
            .drop("digest")
        )
        matches = self._aligned(
            excerpts.filter("rare"), items, "key long", "origin int"
        ).unionByName(repeated)
        doc_matches = matches.withColumns(
            {name: F.col("origin") + F.col(name) for name in ("start", "end")}
        )
        return doc_matches.join(
            stored(hashed_items.select("item", "item_id").distinct()), "item"
        )

    def _aligned(
        self, excerpts: DataFrame, items: DataFrame, *passthrough_cols: str
    ) -> DataFrame:
        """Return ``passthrough_cols`` and the excerpt-relative alignment for each excerpt that matches its item."""
        col_names = [column.split()[0] for column in passthrough_cols]
        pairs = excerpts.join(items, "item").select(
            *col_names, "item", "text", "excerpt"
        )
        schema = f"{', '.join(passthrough_cols)}, item long, start int, end int, score int, similarity double"
        # Repartition to avoid skew, since a single item can have a very large number of candidates.
        return map_batches(pairs.repartition(*col_names), self._align, schema)

    def _seeds(self, items: DataFrame) -> DataFrame:
        """Return one row per ``seed`` and ``item``, with the item's word count in ``words``."""
        ngrams = stored(
            map_batches(
                items, self._item_grams, "item long, words int, position int, seed long"
            )
        )
        counts = ngrams.join(
            stored(
                ngrams.groupBy("seed").agg(F.count_distinct("item").alias("holders"))
            ),
            "seed",
        )
        item_window = Window.partitionBy("item")
        position = F.col("position")
        threshold = F.greatest(
            F.min("holders").over(item_window), F.lit(self.max_items)
        )
        flagged = counts.withColumn("widespread", F.col("holders") > threshold)
        gap = position - F.lag(position).over(
            Window.partitionBy("item", "widespread").orderBy(position)
        )
        coverage = flagged.withColumn(
            "covered", F.when(F.col("widespread"), F.least(gap, F.lit(self.seed_words)))
        )
        has_high_coverage = F.sum("covered").over(
            item_window
        ) > self.min_similarity * F.col("words")
        seeds = coverage.withColumn("is_body", has_high_coverage).filter(
            "NOT widespread OR is_body"
        )
        return stored(seeds.select("seed", "item", "words").distinct())

    def _item_grams(self, batch: pa.RecordBatch) -> tuple:
        words = tokenize_normalized(batch["text"])
        ngrams = words.grams(self.seed_words)
        row, position = expand_indices(ngrams.lengths)
        return (
            batch["item"].take(row),
            words.lengths[row],
            position,
            ngrams.hashes.view(np.int64),
        )

    def _sift(self, batch: pa.RecordBatch, bloom: Broadcast) -> tuple:
        ngrams = tokenize_normalized(batch["text"]).grams(self.seed_words)
        hashes = ngrams.hashes.view(np.int64)
        hit_idx = np.arange(len(hashes))
        for shift in _BLOOM_HASH_SHIFTS:
            bit = hashes[hit_idx] >> shift & _BLOOM_FILTER_BITS - 1
            hit_idx = hit_idx[bloom.value[bit >> 6] >> (bit & 63) & 1 == 1]
        row = np.searchsorted(ngrams.offsets, hit_idx, "right") - 1
        return batch["key"].take(row), hit_idx - ngrams.offsets[row], hashes[hit_idx]

    def _candidates(self, hits: pa.RecordBatch) -> tuple:
        """Merge seed hits at most one item length apart into passages, padded by that length on both sides."""
        hits = hits.sort_by(
            [(name, "ascending") for name in ("key", "item", "position")]
        )
        key, item, position, item_len, count = columns_to_numpy(
            hits, "key", "item", "position", "words", "count"
        )
        first, stop = group_bounds(
            changes(key, item) | (np.diff(position, prepend=0) > item_len)
        )
        start = position[first] - item_len[first]
        end = position[stop - 1] + self.seed_words + item_len[first]
        return (
            key[first],
            item[first],
            np.maximum(start, 0),
            end,
            np.minimum.reduceat(count, first) <= self.rare_count,
        )

    def _align(self, batch: pa.RecordBatch) -> list:
        data, offsets = flatten_bytes(batch["excerpt"])
        excerpts = Sequences(data.view(np.uint64), offsets // 8)
        items = tokenize_normalized(batch["text"])
        alignments = [smith_waterman(items[i], excerpts[i]) for i in range(len(batch))]
        score, start, end = np.array(alignments).T
        similarity = score / (MATCH * items.lengths)
        # Reject partial matches of short items, where a single seed would already cover half of the item.
        is_significant = score >= MATCH * np.minimum(
            items.lengths, 1.5 * self.seed_words
        )
        is_match = is_significant & (
            (similarity >= self.min_similarity) | (score >= MATCH * self.min_words)
        )
        passthrough_cols = (
            batch.drop_columns(["text", "excerpt"]).filter(is_match).columns
        )
        return [
            *passthrough_cols,
            *(column[is_match] for column in (start, end, score, similarity)),
        ]


def _extract_passage_hashes(batch: pa.RecordBatch) -> tuple:
    """Extract the word hashes of each document's candidate passages."""
    (row, passages), words = unnest(batch["passages"]), tokenize_normalized(
        batch["text"]
    )
    start, end = columns_to_numpy(passages, "start", "end")
    lengths = np.minimum(end, words.lengths[row]) - start
    passage_idx, position = expand_indices(lengths)
    hashes = words.hashes[(words.offsets[row] + start)[passage_idx] + position]
    return (
        batch["key"].take(row),
        passages["item"],
        start,
        passages["rare"],
        to_binary_column(hashes, lengths_to_offsets(lengths)),
    )


def _broadcast_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of the seeds.

    A very large benchmark saturates the filter, which slows the job down but causes no false negatives.
    """
    bits = (
        F.shiftright("seed", shift).bitwiseAND(_BLOOM_FILTER_BITS - 1)
        for shift in _BLOOM_HASH_SHIFTS
    )
    cells = seeds.select(F.explode(F.array(*bits)).alias("bit")).groupBy(
        F.shiftright("bit", 6).alias("cell")
    )
    bitmasks = cells.agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits")
    ).toArrow()
    bitmap = np.zeros(_BLOOM_FILTER_BITS // 64, np.int64)
    bitmap[bitmasks["cell"].to_numpy()] = bitmasks["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitmap)
