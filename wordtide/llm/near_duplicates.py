"""Cluster near-duplicate documents with HyperMinHash LSH, verifying candidates by exact Jaccard similarity.

1. Sketch every document. Among documents with identical shingle sets, keep only the first for the following steps.
2. Assign documents to LSH buckets by register band. Compare each member with its bucket's first document, by sketch
   and then exactly. This connects a cluster of duplicates of any size with a linear number of comparisons.
3. Where a bucket still contains multiple components, use the sketches to group them into candidate clusters.
4. In each candidate cluster, compare the documents outside the largest component exactly against all the others.

The last two steps run on tiles of bounded size that return spanning edges rather than all pairs. Every edge is
therefore verified exactly and no candidate is skipped. With the default bands, the sketches miss a pair right at the
threshold about three times in a million.

Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer words than a shingle forms a single shingle.
A null or blank text has no shingles and never matches. Every row is treated as a document: repeated rows are
duplicates of each other, and rows without an id sort last.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wordtide.llm.arrays import changes
from wordtide.llm.batches import (
    to_binary_column,
    flatten_bytes,
    map_batches,
    map_groups,
    columns_to_numpy,
)
from wordtide.llm.components import components_of, merge_labels, spanning_links
from wordtide.llm.corpus import Corpus, DocumentResults
from wordtide.llm.hyperminhash import BUCKETS, band_keys, estimate_jaccard, sketch
from wordtide.llm.tiles import (
    TILE_KEYS,
    find_multi_component_buckets,
    iter_tile_sides,
    assign_tiles,
)
from wordtide.llm.words import Sequences, tokenize_whitespace
from wordtide.storage import stored, temporary_tables

# A pair is compared exactly unless its Jaccard estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5

_PAIRS_SCHEMA = "key long, other long"
# Number of rows on each side of a tile to compare first. For near duplicates, this prunes almost all remaining pairs.
_NUM_PROBES = 4
# Chunk sizes that limit how many sketch pairs, and how many of a tile's shingles, are held in a matrix at once.
_PAIRS_PER_ESTIMATE = 2048
_SHINGLES_PER_PRODUCT = 8192


@dataclass(frozen=True)
class NearDuplicates:
    """Cluster documents whose ``shingle_words``-word shingle sets have at least ``percent``% Jaccard similarity.

    ``tile_size`` only limits the work per task; it does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_rows: int = 5
    tile_size: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.bands * self.band_rows <= BUCKETS:
            raise ValueError(f"the bands must fit into {BUCKETS} registers")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

        ``component_id`` is the smallest id in the connected component. ``kept`` is true for exactly one document
        per component, the one that provides that id.
        """
        corpus = Corpus(docs)
        members = corpus.with_ids(
            self._members(corpus), doc_id="key", component_id="component"
        )
        return members.select(
            "doc_id", "n_shingles", "component_id", _is_representative().alias("kept")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the representative document of each component, preserving all columns."""
        corpus = Corpus(docs)
        with temporary_tables(docs.sparkSession):
            duplicates = DocumentResults(
                self._members(corpus).filter(~_is_representative()).select("key")
            )
        return duplicates.join(corpus.rows, "left_anti").select("row.*")

    def _members(self, corpus: Corpus) -> DataFrame:
        """Return each ``key`` with its ``n_shingles`` and ``component``, labelled by the component's smallest key."""
        schema = "key long, n_shingles long, digest binary, registers binary, buckets array<long>"
        sketches = stored(map_batches(corpus.texts, self._sketch, schema))
        nodes = stored(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("key").alias("node"))
        )
        components = self._connect(
            corpus, sketches, nodes.select(F.col("node").alias("key"))
        )
        digest_components = stored(
            nodes.join(components, "node", "left").select(
                "digest", _component_or_key("node")
            )
        )
        return sketches.join(digest_components, "digest", "left").select(
            "key", "n_shingles", _component_or_key("key")
        )

    def _connect(
        self, corpus: Corpus, sketches: DataFrame, unique_keys: DataFrame
    ) -> DataFrame:
        """Return the ``component`` of each connected ``node`` among the documents with distinct shingle sets."""
        bucketed = (
            DocumentResults(unique_keys)
            .join(sketches)
            .select("key", F.explode("buckets").alias("bucket"))
        )
        bucket_stats = bucketed.groupBy("bucket").agg(
            F.min("key").alias("leader"), F.count("*").alias("size")
        )
        members = stored(
            bucketed.join(stored(bucket_stats.filter("size > 1")), "bucket")
        )
        candidate_keys = DocumentResults(members.select("key").distinct())
        sketches = candidate_keys.join(sketches).select(
            "key", "n_shingles", "registers"
        )
        texts = stored(candidate_keys.join(corpus.texts))

        leader_pairs = (
            members.filter("key != leader")
            .select("key", F.col("leader").alias("other"))
            .distinct()
        )
        sketch_pairs = _join_pair_docs(leader_pairs, sketches)
        candidate_pairs = _join_pair_docs(
            map_batches(sketch_pairs, self._plausible_pairs, _PAIRS_SCHEMA), texts
        )
        components = components_of(
            map_batches(candidate_pairs, self._similar_pairs, _PAIRS_SCHEMA)
        )

        labels = texts.join(components.toDF("key", "component"), "key", "left").select(
            "key", _component_or_key("key")
        )
        # Skip buckets of size two, whose only pair has already been compared.
        candidate_clusters = self._families(
            stored(members.filter("size > 2").join(labels, "key")), sketches, texts
        )
        cluster_members = stored(
            labels.join(candidate_clusters.toDF("component", "bucket"), "component")
        )
        tiles = assign_tiles(
            cluster_members,
            find_multi_component_buckets(cluster_members),
            texts,
            self.tile_size,
        )
        return components_of(
            map_groups(tiles, TILE_KEYS, self._similar_in_tiles, _PAIRS_SCHEMA).union(
                components
            )
        )

    def _families(
        self, members: DataFrame, sketches: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Group components into candidate clusters when their members share a bucket and have similar sketches."""
        mixed_buckets = find_multi_component_buckets(members)
        skewed = mixed_buckets.filter(F.col("outsiders") > self.tile_size).select(
            "bucket"
        )
        if not skewed.isEmpty():
            skewed_docs = members.join(skewed, "bucket", "left_semi")
            isolated = self._loners(
                texts.join(skewed_docs.select("key").distinct(), "key"), sketches
            )
            members = members.join(skewed, "bucket", "left_anti").unionByName(
                skewed_docs.join(isolated, "key", "left_anti")
            )
            members = stored(members)
            mixed_buckets = find_multi_component_buckets(members)
        tiles = assign_tiles(members, mixed_buckets, sketches, self.tile_size)
        return components_of(
            map_groups(tiles, TILE_KEYS, self._plausible_in_tiles, _PAIRS_SCHEMA)
        )

    def _loners(self, docs: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return the keys of documents with too many unique shingles to match any other document in ``docs``.

        Shared boilerplate fills buckets with such documents, and counting shingles is cheaper than comparing pairs.
        """
        shingles = map_batches(docs, self._shingle_rows, "key long, shingle long")
        doc_freqs = shingles.groupBy("shingle").agg(
            F.count("*").alias("holders"), F.min("key").alias("key")
        )
        counts = (
            doc_freqs.filter("holders = 1").groupBy("key").count().join(sketches, "key")
        )
        return stored(
            counts.filter(
                100 * F.col("count") > (100 - self.percent) * F.col("n_shingles")
            ).select("key")
        )

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = tokenize_whitespace(texts)
        shingles = words.grams(self.shingle_words)
        sets = []
        for row, num_words in enumerate(words.lengths):
            if 0 < num_words < self.shingle_words:
                sets.append(
                    Sequences(words[row], np.array([0, num_words]))
                    .grams(num_words)
                    .hashes
                )
            else:
                sorted_hashes = np.sort(shingles[row])
                sets.append(sorted_hashes[changes(sorted_hashes)])
        return sets

    def _shingle_rows(self, batch: pa.RecordBatch) -> tuple:
        sets = self._shingle_sets(batch["text"])
        return np.repeat(batch["key"].to_numpy(), list(map(len, sets))), np.concatenate(
            sets
        ).view(np.int64)

    def _sketch(self, batch: pa.RecordBatch) -> tuple:
        sets = self._shingle_sets(batch["text"])
        sizes = np.array(list(map(len, sets)))
        offsets = np.arange(len(sets) + 1)
        registers = sketch(
            np.repeat(offsets[:-1], sizes), np.concatenate(sets), len(sets)
        )
        buckets = band_keys(registers, self.bands, self.band_rows)
        return (
            batch["key"],
            sizes,
            [xxh3_128_digest(shingles) for shingles in sets],
            to_binary_column(registers.ravel(), offsets * BUCKETS),
            pa.ListArray.from_arrays(offsets * self.bands, buckets.ravel()),
        )

    def _plausible(self, *sketches_and_sizes: np.ndarray) -> np.ndarray:
        estimate, buckets = estimate_jaccard(*sketches_and_sizes)
        threshold = self.percent / 100
        # Allow one bucket of tolerance for the collision correction when the standard error approaches zero.
        return (
            estimate
            >= threshold
            - _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / buckets)
            - 1 / buckets
        )

    def _plausible_pairs(self, batch: pa.RecordBatch) -> list:
        sketches = _decode_registers(batch["registers"]), _decode_registers(
            batch["other_registers"]
        )
        is_candidate = self._plausible(
            *sketches, *columns_to_numpy(batch, "n_shingles", "other_n_shingles")
        )
        return batch.select(["key", "other"]).filter(is_candidate).columns

    def _similar(
        self, overlap: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (sizes + other_sizes - overlap)

    def _similar_pairs(self, batch: pa.RecordBatch) -> list:
        pairs = zip(
            self._shingle_sets(batch["text"]),
            self._shingle_sets(batch["other_text"]),
            strict=True,
        )
        counts = [
            (len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))
            for a, b in pairs
        ]
        return (
            batch.select(["key", "other"])
            .filter(self._similar(*np.array(counts).T))
            .columns
        )

    def _plausible_in_tiles(self, batch: pa.RecordBatch) -> np.ndarray:
        (component, sizes), registers = columns_to_numpy(
            batch, "component", "n_shingles"
        ), _decode_registers(batch["registers"])
        edges = []
        for left_rows, right_rows in iter_tile_sides(batch):
            rows = np.append(left_rows, right_rows)
            labels, (a, b) = (
                component[rows],
                np.ogrid[: len(left_rows), len(left_rows) : len(rows)],
            )
            probe_mask = (a < _NUM_PROBES) | (b < len(left_rows) + _NUM_PROBES)
            for mask in filter(np.any, (probe_mask, ~probe_mask)):
                pairs = np.argwhere(mask & (labels[a] != labels[b])) + [
                    0,
                    len(left_rows),
                ]
                for chunk in np.array_split(
                    pairs, 1 + len(pairs) // _PAIRS_PER_ESTIMATE
                ):
                    is_candidate = self._plausible(
                        *registers[rows[chunk.T]], *sizes[rows[chunk.T]]
                    )
                    labels = merge_labels(labels, *chunk[is_candidate].T)
            edges.append(spanning_links(component[rows], labels))
        return np.hstack(edges)

    def _similar_in_tiles(self, batch: pa.RecordBatch) -> np.ndarray:
        component = batch["component"].to_numpy()
        sets = self._shingle_sets(batch["text"])
        sizes, pairs = np.array(list(map(len, sets))), []
        for left_rows, right_rows in iter_tile_sides(batch):
            overlap = _intersection_sizes(
                [sets[row] for row in left_rows], [sets[row] for row in right_rows]
            )
            a, b = np.nonzero(
                self._similar(overlap, sizes[left_rows, None], sizes[right_rows])
            )
            pairs.append([left_rows[a], right_rows[b]])
        return spanning_links(component, merge_labels(component, *np.hstack(pairs)))


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes between the ``left`` and ``right`` sets using matrix multiplication."""
    overlap = np.zeros((len(left), len(right)), np.int64)
    if not overlap.size:
        return overlap
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    for start in range(0, len(common), _SHINGLES_PER_PRODUCT):
        chunk = common[start : start + _SHINGLES_PER_PRODUCT]
        incidence = np.array(
            [
                s.take(np.searchsorted(s, chunk), mode="clip") == chunk
                for s in left + right
            ],
            "f4",
        )
        overlap += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlap


def _decode_registers(column: pa.Array) -> np.ndarray:
    return flatten_bytes(column)[0].view("<u2").reshape(len(column), BUCKETS)


def _join_pair_docs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``docs`` to each pair on both ``key`` and ``other``, naming the latter's columns ``other_<name>``."""
    other_docs = docs.toDF(
        *("other" if name == "key" else f"other_{name}" for name in docs.columns)
    )
    return pairs.join(docs, "key").join(other_docs, "other")


def _component_or_key(key_col: str) -> Column:
    return F.coalesce("component", key_col).alias("component")


def _is_representative() -> Column:
    return F.col("key") == F.col("component")
