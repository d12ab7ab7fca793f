"""Predict a post's community from its keywords, since messages and the history table do not include it."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.joins import Lookup, lookup_join
from wordtide.operators.ranking import rank_all
from wordtide.settings import ROWS_PER_CHUNK
from wordtide.storage import (
    materialize,
    read_json,
    stored,
    temporary_tables,
    write_json,
)

# One in this many training posts goes to the validation set used to tune the mixture weight.
_VALIDATION_MODULUS = 8

# A tile scores a block of posts (this many chunks of keyword mentions) against a band of this many communities.
_PIECES_PER_BLOCK = 4
_COMMUNITIES_PER_BAND = 512
_MAX_SCORES_PER_CHUNK = 1 << 18


class Accuracy(NamedTuple):
    """Accuracy of the model and of a majority-class baseline that always predicts the largest training community."""

    model: float | None
    baseline: float | None


class CommunityClassifier:
    """Naive Bayes classifier over a post's distinct ``keywords``, saved in ``folder``.

    Each community's word distribution is interpolated with the corpus distribution (Jelinek-Mercer smoothing), so
    words unseen in a community need no entry. The model is therefore a sparse table applied with a join, whereas
    MLlib would need a dense community-by-word matrix in every task.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def fit(
        self, posts: DataFrame, mixture_weights: Sequence[float] = (0.3, 0.1, 0.03)
    ) -> None:
        """Train on each post's ``community`` and ``keywords``, and save the model to a new folder.

        ``mixture_weights`` lists candidate weights for a community's own word distribution. The most accurate on the
        validation set is selected, with ties going to the first. Low weights suit large communities with many topics.
        """
        is_validation = F.xxhash64("post_id") % _VALIDATION_MODULUS == 0
        correct_counts = (
            F.count_if(F.col("guesses")[i] == F.col("community"))
            for i in range(len(mixture_weights))
        )
        with temporary_tables(self.spark):
            predictions = _predict_communities(
                posts.filter(is_validation),
                *_tables(posts.filter(~is_validation)),
                mixture_weights,
            )
            scores = dict(
                zip(
                    mixture_weights,
                    predictions.agg(*correct_counts).first(),
                    strict=True,
                )
            )
            write_json(
                self.spark, f"{self.folder}/own_share.json", max(scores, key=scores.get)
            )
            for name, table in zip(("sizes", "lifts"), _tables(posts), strict=True):
                table.write.parquet(f"{self.folder}/{name}")

    def predict(self, posts: DataFrame) -> DataFrame:
        """Load the saved model and add the most likely training community as ``predicted``."""
        mixture_weight = read_json(self.spark, f"{self.folder}/own_share.json")
        predictions = _predict_communities(
            posts, self._read("sizes"), self._read("lifts"), [mixture_weight]
        )
        return predictions.select(
            *posts.columns, F.col("guesses")[0].alias("predicted")
        )

    def accuracy(self, predictions: DataFrame) -> Accuracy:
        """Evaluate the output of ``predict`` against the true ``community`` labels."""
        label_cols = F.col("predicted"), F.lit(
            _get_largest_community(self._read("sizes"))[0]
        )
        return Accuracy(
            *predictions.agg(
                *(F.avg((F.col("community") == c).cast("int")) for c in label_cols)
            ).first()
        )

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


def _tables(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the post count per community and each word's ``lift``: its community rate divided by its overall rate."""
    community_sizes = materialize(
        posts.groupBy("community").agg(F.count("*").alias("posts"))
    )
    counts = stored(_mentions(posts, "community").groupBy("community", "word").count())
    community_totals = Lookup(
        counts.groupBy("community")
        .agg(F.sum("count").alias("words"))
        .join(community_sizes, "community")
    )
    corpus_total = community_totals.table.agg(F.sum("words")).scalar()
    word_totals = counts.groupBy("word").agg(F.sum("count").alias("of_word"))
    lift = (F.col("count") / F.col("words")) / (F.col("of_word") / corpus_total)
    counts_with_totals = lookup_join(
        community_totals.join(counts, ["community"]), word_totals, ["word"]
    )
    return community_sizes, counts_with_totals.select(
        "word", "community", "posts", lift.alias("lift")
    )


def _predict_communities(
    posts: DataFrame,
    community_sizes: DataFrame,
    lifts: DataFrame,
    mixture_weights: Sequence[float],
) -> DataFrame:
    """Add ``guesses``, an array with the most likely community for each mixture weight.

    Communities that share no words with a post are scored by their prior alone, so only the largest needs checking.
    """
    communities = Lookup(rank_all(community_sizes, ["community"]))
    candidates = communities.join(
        _predict_per_band(posts, communities, lifts, mixture_weights), ["rank"]
    )
    largest_name, largest_size = _get_largest_community(community_sizes)
    fallback = F.round(F.ln(F.lit(largest_size)), 9).alias("odds"), F.lit(
        largest_name
    ).cast("string").alias("community")

    def select_best_community(weight_idx: int) -> Column:
        best_candidate = F.max(
            F.when(F.col("place") == weight_idx, F.struct("odds", "community"))
        )
        return F.greatest(best_candidate, F.struct(*fallback))["community"]

    predictions = candidates.groupBy("post_id").agg(
        F.array(*map(select_best_community, range(len(mixture_weights)))).alias(
            "guesses"
        )
    )
    prediction_or_fallback = F.coalesce(
        "guesses", F.array_repeat(fallback[1], len(mixture_weights))
    )
    return (
        posts.dropna(subset="post_id")
        .join(predictions, "post_id", "left")
        .withColumn("guesses", prediction_or_fallback)
    )


def _predict_per_band(
    posts: DataFrame,
    communities: Lookup,
    lifts: DataFrame,
    mixture_weights: Sequence[float],
) -> DataFrame:
    """Return the best community's ``rank`` and log ``odds`` for each post, community band and mixture weight.

    ``place`` is the index into ``mixture_weights``. A word's lifts are shuffled once to each block of posts that uses
    it, which avoids creating a row per (mention, community) pair.
    """
    spark = posts.sparkSession
    band = F.floor(F.col("rank") / _COMMUNITIES_PER_BAND).alias("model_band")
    post_keywords = posts.dropna(subset="post_id").select(
        "post_id", F.array_distinct("keywords").alias("keywords")
    )
    num_mentions = post_keywords.agg(F.sum(F.array_size("keywords"))).first()[0] or 0
    num_blocks = max(
        ceil(num_mentions / ROWS_PER_CHUNK.get(spark) / _PIECES_PER_BLOCK),
        spark.sparkContext.defaultParallelism,
    )
    bucketed_posts = post_keywords.withColumn(
        "block", F.pmod(F.xxhash64("post_id"), F.lit(num_blocks))
    )

    def replicate_rows(df: DataFrame, index_col: str, num_copies: int) -> DataFrame:
        return df.withColumn(
            index_col,
            F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1).cast("bigint"))),
        )

    def collect_by_band(df: DataFrame, value_col: str, *keys: str) -> DataFrame:
        ranks = F.collect_list(F.col("rank").cast("int"))
        values = F.collect_list(F.col(value_col).cast("double"))
        partitioned = df.select(*keys, band, "rank", value_col).repartition(
            *keys, "model_band"
        )
        return partitioned.groupBy(*keys, "model_band").agg(
            ranks.alias("ranks"), values.alias("values")
        )

    word_lifts = stored(
        collect_by_band(
            communities.join(lifts.drop("posts"), ["community"]), "lift", "word"
        )
    )
    block_words = (
        _mentions(bucketed_posts, "block").distinct().toDF("model_block", "word")
    )
    # Each band's community sizes are passed as a sentinel row with a null word.
    priors = replicate_rows(
        collect_by_band(communities.table, "posts"), "model_block", num_blocks
    )
    model = block_words.join(word_lifts.hint("merge"), "word").unionByName(
        priors, allowMissingColumns=True
    )
    tiles = replicate_rows(
        bucketed_posts, "band", communities.row_count // _COMMUNITIES_PER_BAND + 1
    ).groupBy("block", "band")

    def predict_tile(tile_posts: pa.Table, tile_model: pa.Table) -> pa.Table:
        fields = {
            "post_id": tile_posts["post_id"].type,
            "place": pa.int32(),
            "rank": pa.int64(),
            "odds": pa.float64(),
        }
        scored_chunks = (
            _score_tile(tile_posts, tile_model, mixture_weights)
            if len(tile_posts) and len(tile_model)
            else ()
        )
        schema = pa.schema(fields)
        return pa.Table.from_batches(
            [pa.record_batch(chunk, schema=schema) for chunk in scored_chunks], schema
        )

    output_schema = f"post_id {posts.schema['post_id'].dataType.simpleString()}, place int, rank bigint, odds double"
    return stored(
        tiles.cogroup(model.groupBy("model_block", "model_band")).applyInArrow(
            predict_tile, output_schema
        )
    )


def _score_tile(
    posts: pa.Table, model: pa.Table, mixture_weights: Sequence[float]
) -> Iterator[list]:
    """Score a tile's posts in chunks. Ties go to the community whose name sorts last."""
    posts = posts.sort_by("post_id")
    community_sizes = model.filter(model["word"].is_null()).to_pylist()[0]
    max_rank = max(community_sizes["ranks"])
    num_communities = len(community_sizes["ranks"])
    log_priors = np.log(community_sizes["values"])[
        np.argsort(community_sizes["ranks"])[::-1]
    ]
    col_idx = max_rank - pc.list_flatten(model["ranks"]).to_numpy()
    lifts = pc.list_flatten(model["values"]).to_numpy()
    entry_counts = pc.list_value_length(model["ranks"]).to_numpy()

    keywords = posts["keywords"].combine_chunks()
    word_idx = (
        pc.index_in(keywords.flatten(), model["word"].combine_chunks(), skip_nulls=True)
        .fill_null(-1)
        .to_numpy()
    )
    encoded_ids = pc.dictionary_encode(posts["post_id"].combine_chunks())
    post_idx = encoded_ids.indices.take(keywords.value_parent_indices()).to_numpy()[
        word_idx >= 0
    ]
    word_idx = word_idx[word_idx >= 0]
    end_offsets = np.cumsum(entry_counts)[word_idx]
    entry_counts = entry_counts[word_idx]
    chunk_ids = (
        np.cumsum(
            np.bincount(post_idx, entry_counts, len(encoded_ids.dictionary))
            + num_communities
        )
        // _MAX_SCORES_PER_CHUNK
    )
    chunk_bounds = np.flatnonzero(np.diff(chunk_ids[post_idx], prepend=-1, append=-1))

    for weight_idx, weight in enumerate(mixture_weights):
        log_ratios = np.log1p(lifts * weight / (1 - weight))
        for start, end in pairwise(chunk_bounds):
            counts, (chunk_posts, row_idx) = entry_counts[start:end], np.unique(
                post_idx[start:end], return_inverse=True
            )
            entry_idx = np.repeat(
                end_offsets[start:end] - np.cumsum(counts), counts
            ) + np.arange(counts.sum())
            flat_idx = np.repeat(row_idx * num_communities, counts) + col_idx[entry_idx]
            log_odds = np.full(len(chunk_posts) * num_communities, -np.inf)
            log_odds[flat_idx] = 0
            log_odds = (
                (
                    log_odds
                    + np.bincount(flat_idx, log_ratios[entry_idx], len(log_odds))
                ).reshape(-1, num_communities)
                + log_priors
            ).round(9)
            yield [
                encoded_ids.dictionary.take(chunk_posts),
                [weight_idx] * len(chunk_posts),
                max_rank - log_odds.argmax(1),
                log_odds.max(1),
            ]


def _get_largest_community(community_sizes: DataFrame) -> tuple[str | None, int]:
    return community_sizes.orderBy(F.desc("posts"), "community").first() or (None, 1)


def _mentions(posts: DataFrame, key: str) -> DataFrame:
    return posts.select(key, F.explode(F.array_distinct("keywords")).alias("word"))
