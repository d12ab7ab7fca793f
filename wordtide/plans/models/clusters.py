"""K-means clustering of posts on L2-normalized keyword vectors.

Each keyword is a separate dimension. Centroids are stored as a table with one row per keyword and one weight per
cluster.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.operators.joins import Lookup, lookup_join
from wordtide.operators.ranking import top
from wordtide.operators.word_matrix import Block, WordMatrix, word_matrix
from wordtide.storage import materialize

_CENTROIDS_SCHEMA = "word string, weights array<double>"

# Training stops once an iteration improves the explained sum of squares by no more than this fraction.
_TOLERANCE = 0.003
_MAX_ITERATIONS = 30


def cluster_posts(
    posts: DataFrame, folder: str, num_clusters: int = 20, min_doc_freq: int = 5
) -> DataFrame:
    """Assign each post a ``cluster`` and save the centroids to a new ``folder`` for ``assign_clusters``.

    The vocabulary is limited to ``keywords`` that appear in at least ``min_doc_freq`` posts. ``terms`` counts a post's
    distinct vocabulary words, and a post with none gets a null cluster. ``posts`` is read several times.
    """
    doc_freqs = (
        posts.select(F.explode(F.array_distinct("keywords")).alias("word"))
        .groupBy("word")
        .count()
    )
    vocabulary = doc_freqs.filter(F.col("count") >= min_doc_freq).select("word")
    with word_matrix(_build_unit_vectors(posts, vocabulary), num_clusters) as matrix:
        centroids, objective = _seeds(matrix), 0.0
        squared_norms = _compute_squared_norms(centroids, num_clusters)
        for _ in range(_MAX_ITERATIONS if squared_norms.any() else 0):
            centroids, cluster_sizes = _update_centroids(
                matrix, centroids, squared_norms
            )
            squared_norms, previous_objective = (
                _compute_squared_norms(centroids, num_clusters),
                objective,
            )
            if (objective := cluster_sizes @ squared_norms) <= previous_objective * (
                1 + _TOLERANCE
            ):
                break
        centroids.write.parquet(folder)
        return _with_cluster_assignments(
            posts, matrix, centroids, squared_norms
        ).select("post_id", "terms", "cluster")


def assign_clusters(posts: DataFrame, folder: str) -> DataFrame:
    """Add the ``cluster`` of each post's nearest saved centroid, or null if its ``keywords`` are all unknown."""
    centroids = posts.sparkSession.read.schema(_CENTROIDS_SCHEMA).parquet(folder)
    num_clusters = centroids.agg(F.max(F.size("weights"))).first()[0] or 1
    with word_matrix(
        _build_unit_vectors(posts, centroids.select("word")), num_clusters
    ) as matrix:
        return _with_cluster_assignments(
            posts, matrix, centroids, _compute_squared_norms(centroids, num_clusters)
        ).select(*posts.columns, "cluster")


def _build_unit_vectors(posts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    mentions = lookup_join(
        posts.select("post_id", F.explode("keywords").alias("word")),
        vocabulary,
        ["word"],
    )
    l2_norm = F.sqrt(F.sum(F.pow("count", 2)).over(Window.partitionBy("post_id")))
    term_counts = mentions.groupBy("post_id", "word").count()
    return term_counts.select(
        "post_id", "word", (F.col("count") / l2_norm).alias("value")
    )


def _seeds(matrix: WordMatrix) -> DataFrame:
    """Initialize the centroids from a pseudorandom sample of posts.

    Sparse unit vectors are all roughly equidistant, so distance-based initialization would pick outliers.
    """
    seed_posts = Lookup(
        top(
            matrix.entries.select("post_id").distinct(),
            [F.xxhash64("post_id")],
            matrix.width,
        )
    )
    weights = (
        F.sum(F.when(F.col("rank") == rank + 1, F.col("value")).otherwise(0.0))
        for rank in range(matrix.width)
    )
    entries_with_rank = seed_posts.join(matrix.entries, ["post_id"], "left")
    return materialize(
        entries_with_rank.groupBy("word").agg(F.array(*weights).alias("weights"))
    )


def _compute_squared_norms(centroids: DataFrame, num_clusters: int) -> np.ndarray:
    norm_exprs = (
        F.zeroifnull(F.sum(F.pow(F.col("weights")[cluster], 2)))
        for cluster in range(num_clusters)
    )
    return np.array(centroids.agg(*norm_exprs).first())


def _find_nearest_centroids(block: Block, squared_norms: np.ndarray) -> np.ndarray:
    """Return the index of each post's nearest centroid, excluding zero-norm centroids (empty clusters)."""
    distances = squared_norms - 2 * block.by_post(
        block.value[:, None] * block.weights[block.column]
    )
    return np.where(squared_norms > 0, distances.round(12), np.inf).argmin(axis=1)


def _update_centroids(
    matrix: WordMatrix, centroids: DataFrame, squared_norms: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Recompute each centroid as the mean of its assigned posts, and return the centroids and cluster sizes.

    The sizes are aggregated in the same pass, as a sentinel row with a null word.
    """

    def compute_partial_sums(block: Block) -> tuple[pa.Array, np.ndarray]:
        membership = np.eye(len(squared_norms))[
            _find_nearest_centroids(block, squared_norms)
        ]
        totals = block.by_word(block.value[:, None] * membership[block.row])
        words = pa.concat_arrays([block.words, pa.nulls(1, block.words.type)])
        return words, np.vstack((totals, membership.sum(axis=0)))

    totals = matrix.total(centroids, compute_partial_sums)
    cluster_sizes = totals.filter(F.isnull("word")).collect()[0].weights
    means = F.zip_with(
        "weights",
        F.lit(cluster_sizes),
        lambda total, size: total / F.greatest(size, F.lit(1.0)),
    )
    return totals.dropna(subset="word").withColumn("weights", means), np.array(
        cluster_sizes
    )


def _with_cluster_assignments(
    posts: DataFrame,
    matrix: WordMatrix,
    centroids: DataFrame,
    squared_norms: np.ndarray,
) -> DataFrame:
    def assign_block(block: Block) -> pa.Table:
        term_counts = np.bincount(block.row).astype(np.int32)
        cluster_ids = _find_nearest_centroids(block, squared_norms).astype(np.int32)
        return pa.table(
            {"post_id": block.posts, "terms": term_counts, "cluster": cluster_ids}
        )

    assignments = materialize(
        matrix.apply(centroids, assign_block, "post_id bigint, terms int, cluster int")
    )
    return posts.join(assignments, "post_id", "left").fillna(0, "terms")
