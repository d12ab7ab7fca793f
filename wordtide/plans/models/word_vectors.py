"""Word vectors built from co-occurrence counts, and nearest-neighbour search over them.

Each word is represented by its positive pointwise mutual information (PPMI) with its context words (Levy, Goldberg and
Dagan, 2015). Signed feature hashing projects these vectors to a fixed size, preserving cosine similarity in
expectation. Unlike word2vec, this only requires counting, so it needs no shared model and no cap on words or contexts.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.joins import Lookup
from wordtide.operators.ranking import by_count, top_per_group
from wordtide.storage import stored

# Raising context counts to this power keeps rare contexts from dominating.
_CONTEXT_SMOOTHING = 0.75

_PARTIAL_VECTORS_SCHEMA = "word string, slot array<int>, value array<double>"
_MAX_TERMS_PER_CHUNK = 1 << 20
_RELATED_WORDS_SCHEMA = (
    "word string, related_word string, similarity double, related_count bigint"
)


def learn_vectors(
    posts: DataFrame, vector_size: int = 4096, window_size: int = 4
) -> DataFrame:
    """Return each ``word`` in the posts' ``keywords`` with its ``count`` and L2-normalized vector.

    Vectors are sparse, stored as ``slots`` (indices below ``vector_size``) and their ``values``. A word with no
    positively associated context word gets an empty vector. ``posts`` is read twice.
    """
    pair_counts = stored(
        _extract_cooccurrences(posts, window_size)
        .groupBy("word", "nearby")
        .agg(F.count("*").alias("meetings"))
    )
    pair_words = pair_counts.select(
        F.explode(F.array("word", "nearby")).alias("word"), "meetings"
    )
    marginals = Lookup(
        pair_words.groupBy("word").agg(F.sum("meetings").alias("of_word"))
    )
    smoothed_total = marginals.table.agg(
        F.sum(F.pow("of_word", _CONTEXT_SMOOTHING))
    ).scalar()
    pairs_with_marginals = marginals.join(
        marginals.join(pair_counts, ["word"]),
        ["nearby"],
        word="nearby",
        of_word="of_nearby",
    )
    pair_cols = "word", "nearby", "of_word", "of_nearby"
    both_directions = F.stack(
        F.lit(2), *pair_cols, "nearby", "word", "of_nearby", "of_word"
    ).alias(*pair_cols)
    symmetric_pairs = pairs_with_marginals.select("meetings", both_directions)

    expected_count = (
        F.col("of_word") * F.pow("of_nearby", _CONTEXT_SMOOTHING) / smoothed_total
    )
    # Give frequent pairs more weight because their PMI estimates are more reliable.
    weighted_pmi = F.ln(F.col("meetings") / expected_count) * F.sqrt("meetings")
    slot = F.pmod(F.hash("nearby"), F.lit(vector_size)).alias("slot")
    sign = F.signum(F.xxhash64("nearby"))
    terms = symmetric_pairs.where(weighted_pmi > 0).select(
        "word", slot, (sign * weighted_pmi).alias("value")
    )
    # Both aggregations below share one shuffle. Size partitions by term count, not by the far fewer partial vectors.
    num_partitions = max(
        2 * pair_counts.count() // _MAX_TERMS_PER_CHUNK + 1,
        posts.sparkSession.sparkContext.defaultParallelism,
    )
    partial_vectors = terms.mapInArrow(
        _aggregate_partial_vectors, _PARTIAL_VECTORS_SCHEMA
    ).repartition(num_partitions, "word")
    exploded = partial_vectors.select(
        "word", F.inline_outer(F.arrays_zip("slot", "value"))
    )
    projected = exploded.groupBy("word", "slot").agg(F.sum("value").alias("value"))
    raw_vectors = (
        projected.where("value != 0")
        .groupBy("word")
        .agg(
            F.collect_list(F.struct("slot", "value")).alias("parts"),
            F.sqrt(F.sum(F.pow("value", 2))).alias("length"),
        )
    )

    word_counts = (
        posts.select(F.explode("keywords").alias("word")).groupBy("word").count()
    )
    entries = F.coalesce("parts", F.array())
    values = F.transform(entries["value"], lambda value: value / F.col("length")).alias(
        "values"
    )
    return word_counts.join(raw_vectors, "word", "left").select(
        "word", "count", entries["slot"].alias("slots"), values
    )


def find_related_words(
    vectors: DataFrame, keywords: int = 100, k: int = 10
) -> DataFrame:
    """Return the ``k`` nearest other words by exact cosine similarity for the ``keywords`` most frequent words."""
    vectors = vectors.where(F.size("slots") > 0)
    query_rows = vectors.orderBy(*by_count()).take(keywords)
    query_words = np.array([row.word for row in query_rows], dtype=object)
    # The last row is zero padding: slots beyond those used by the query words are clipped to it.
    query_matrix = np.zeros(
        (max((max(row.slots) for row in query_rows), default=0) + 2, len(query_rows))
    )
    for query_idx, row in enumerate(query_rows):
        query_matrix[row.slots, query_idx] = row["values"]

    def find_batch_candidates(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("word")
            sparse_vectors = zip(batch["slots"], batch["values"], strict=True)
            similarities = np.column_stack(
                [
                    values @ query_matrix.take(slots, 0, mode="clip")
                    for slots, values in sparse_vectors
                ]
            )
            # Take k + 1 because each word matches itself. The stable sort keeps ties in word order.
            top_idx = np.argsort(-similarities.round(9), axis=1, kind="stable")[
                :, : k + 1
            ]
            yield pd.DataFrame(
                {
                    "word": query_words.repeat(top_idx.shape[1]),
                    "related_word": batch["word"].to_numpy()[top_idx.ravel()],
                    "similarity": np.take_along_axis(similarities, top_idx, axis=1)
                    .round(9)
                    .ravel(),
                    "related_count": batch["count"].to_numpy()[top_idx.ravel()],
                }
            )

    candidates = vectors.mapInPandas(
        find_batch_candidates, _RELATED_WORDS_SCHEMA
    ).where(F.col("word") != F.col("related_word"))
    nearest = top_per_group(
        candidates, ["word"], [F.desc("similarity"), "related_word"], k
    )
    return nearest.select("word", "rank", "related_word", "similarity", "related_count")


def _extract_cooccurrences(posts: DataFrame, window_size: int) -> DataFrame:
    """Return one row per co-occurrence of two different words at most ``window_size`` keywords apart.

    Each pair is ordered so that ``word`` sorts before ``nearby``.
    """
    return (
        posts.select("keywords", F.posexplode("keywords").alias("place", "word"))
        .select(
            "word",
            F.explode(F.slice("keywords", F.col("place") + 2, window_size)).alias(
                "nearby"
            ),
        )
        .where(F.col("word") != F.col("nearby"))
        .select(
            F.least("word", "nearby").alias("word"),
            F.greatest("word", "nearby").alias("nearby"),
        )
    )


def _aggregate_partial_vectors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate bounded chunks of terms into one row per word, to avoid shuffling the word with every term."""
    for first_batch in batches:
        buffer = [first_batch]
        row_count = len(first_batch)
        while (
            row_count < _MAX_TERMS_PER_CHUNK
            and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
            row_count += len(batch)
        sums = (
            pa.Table.from_batches(buffer)
            .group_by(["word", "slot"], use_threads=False)
            .aggregate([("value", "sum")])
        )
        partial_vectors = sums.group_by("word", use_threads=False).aggregate(
            [("slot", "list"), ("value_sum", "list")]
        )
        yield from partial_vectors.rename_columns(
            {"slot_list": "slot", "value_sum_list": "value"}
        ).to_batches()
