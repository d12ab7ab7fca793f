"""Keyword rankings across the full history and per batch."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import DAY, HOUR, batch_label, epoch_seconds, add_seconds
from wordtide.operators.keywords import StopWords, count_keywords, explode_keywords
from wordtide.operators.periods import get_max_timestamp
from wordtide.operators.ranking import (
    by_count,
    first_per_group,
    rank_all,
    top,
    top_per_group,
    with_previous_row,
)
from wordtide.schema import POST_KEY_FIELDS
from wordtide.sources.history import ParquetTable
from wordtide.sources.report import KeywordReport
from wordtide.storage import materialize

log = logging.getLogger(__name__)


def rank_keywords(posts: DataFrame, stop_words: StopWords) -> DataFrame:
    """Rank all keywords by occurrence count."""
    return rank_all(count_keywords(posts, stop_words), by_count())


def rank_deduplicated_keywords(history: DataFrame, stop_words: StopWords) -> DataFrame:
    """Rank keywords using the latest version of each post. ``stored_count`` is the count before deduplication.

    The history stores a post once per poll, so raw counts are biased towards posts that stay at the top of
    low-traffic feeds.
    """
    post_texts = history.select(*POST_KEY_FIELDS, "text_content", "batch_at")
    latest_posts = first_per_group(
        post_texts, POST_KEY_FIELDS, [F.desc("batch_at"), F.desc("text_content")]
    )
    combined = latest_posts.withColumn("once", F.lit(True)).unionByName(
        post_texts.withColumn("once", F.lit(False))
    )
    counts = (
        explode_keywords(combined, stop_words, "once")
        .groupBy("word")
        .agg(
            F.count_if("once").alias("count"),
            F.count_if(~F.col("once")).alias("stored_count"),
        )
    )
    return rank_all(counts, by_count())


def rank_keywords_with_decay(
    history: DataFrame, stop_words: StopWords, k: int = 100, half_life: int = 6 * HOUR
) -> DataFrame:
    """Return the top ``k`` keywords by exponentially decayed occurrence count (``heat``).

    An occurrence's weight halves every ``half_life`` seconds. Unlike ranking only the latest batch, this stays
    stable when a batch is unusually small.
    """
    age_seconds = epoch_seconds(get_max_timestamp(history, "batch_at")) - epoch_seconds(
        "batch_at"
    )
    weighted_keywords = explode_keywords(
        history, stop_words, F.pow(0.5, age_seconds / half_life).alias("heat")
    )
    decayed_counts = weighted_keywords.groupBy("word").agg(
        F.count("*").alias("count"), F.sum("heat").alias("heat")
    )
    return top(decayed_counts, [F.round("heat", 6).desc(), "word"], k)


def write_trend_report(
    spark: SparkSession,
    history_folder: str,
    stop_words: StopWords,
    report_folder: str,
    limit: int | None = None,
    latest_file_only: bool = False,
) -> bool:
    """Overwrite the report with the keyword ranking for the latest batch, or optionally only the latest file.

    Returns False and leaves the existing report unchanged if the history is missing or empty.
    """
    history = ParquetTable(spark, history_folder)
    posts = (
        history.read_latest_file() if latest_file_only else history.read_latest_batch()
    )
    if posts.isEmpty():
        log.warning(
            "No posts found in %s; the report was left as it is", history_folder
        )
        return False
    KeywordReport(spark, report_folder).replace(
        count_keywords(posts, stop_words), limit
    )
    return True


def rank_keywords_per_batch(
    history: DataFrame, stop_words: StopWords, k: int
) -> DataFrame:
    """Return the ``k`` most frequent keywords in each batch."""
    rankings = top_per_group(
        count_keywords(history, stop_words, "batch_at"), ["batch_at"], by_count(), k
    )
    return rankings.select(
        "batch_at",
        "rank",
        batch_label("batch_at").alias("batch_label"),
        "word",
        "count",
    )


def compute_rank_changes(
    history: DataFrame, stop_words: StopWords, k: int = 20
) -> DataFrame:
    """Classify changes in the top ``k`` keywords between consecutive batches as entered, left, up, down or same."""
    rankings = materialize(
        rank_keywords_per_batch(history, stop_words, k).select(
            "batch_at", "word", "rank"
        )
    )
    batches = with_previous_row(history.select("batch_at").distinct(), "batch_at")
    previous_rankings = (
        batches.select("batch_at", F.col("previous.batch_at").alias("previous_at"))
        .join(
            rankings.withColumnsRenamed(
                {"batch_at": "previous_at", "rank": "previous_rank"}
            ),
            "previous_at",
        )
        .drop("previous_at")
    )
    rank = F.col("rank")
    previous_rank = F.col("previous_rank")
    movement = (
        F.when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return rankings.join(previous_rankings, ["batch_at", "word"], "full").withColumn(
        "movement", movement
    )


def rising_keywords(
    history: DataFrame,
    stop_words: StopWords,
    k: int = 100,
    period: int = DAY,
    min_count: int = 5,
) -> DataFrame:
    """Return the top ``k`` keywords by growth ratio in the last ``period`` seconds versus the preceding period.

    Add-one smoothing on both counts keeps the ratio finite for new keywords.
    """
    latest_batch_at = get_max_timestamp(history, "batch_at")
    is_recent = (F.col("batch_at") > add_seconds(latest_batch_at, -period)).alias(
        "is_recent"
    )
    lookback_posts = history.filter(
        F.col("batch_at") > add_seconds(latest_batch_at, -2 * period)
    )
    counts = (
        explode_keywords(lookback_posts, stop_words, is_recent)
        .groupBy("word")
        .agg(
            F.count_if("is_recent").alias("recent_count"),
            F.count_if(~F.col("is_recent")).alias("earlier_count"),
        )
        .filter(F.col("recent_count") >= min_count)
        .withColumn(
            "growth", (F.col("recent_count") + 1) / (F.col("earlier_count") + 1)
        )
    )
    return top(counts, [F.desc("growth"), "word"], k)
