"""Timeliness checks: schedule gaps and ingestion latency."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import (
    POLL_INTERVAL,
    epoch_seconds,
    floor_timestamp,
    valid_epoch_or_null,
)
from wordtide.functions.common import sum_or_zero
from wordtide.operators.ordered import order_statistics
from wordtide.operators.posts import get_first_seen_posts
from wordtide.operators.ranking import with_previous_row
from wordtide.storage import materialize


def find_schedule_gaps(messages: DataFrame, interval: int = POLL_INTERVAL) -> DataFrame:
    """Return one row per gap of consecutive empty time slots, with the message counts of the adjacent slots."""
    slot_counts = messages.groupBy(
        floor_timestamp("arrived_at", interval).alias("slot")
    ).count()
    gap_start = F.unix_seconds("previous.slot") + interval
    missed_runs = F.floor((F.unix_seconds("slot") - gap_start) / interval)
    return (
        with_previous_row(slot_counts, "slot")
        .filter(missed_runs > 0)
        .select(
            F.timestamp_seconds(gap_start).alias("gap_start"),
            F.col("slot").alias("gap_end"),
            missed_runs.alias("missed_runs"),
            F.col("previous.count").alias("messages_before"),
            F.col("count").alias("messages_after"),
        )
    )


def ingest_lag(
    submissions: DataFrame, late_threshold: int = POLL_INTERVAL
) -> DataFrame:
    """Compute the exact median, p95 and maximum seconds from post creation to first fetch, per community."""
    lag = epoch_seconds("fetched_at") - valid_epoch_or_null(F.col("created_utc"))
    post_lags = (
        get_first_seen_posts(submissions).select("community", lag.alias("lag")).dropna()
    )
    lag_counts = materialize(post_lags.groupBy("community", "lag").count())
    percentiles = order_statistics(
        lag_counts,
        ["community"],
        "lag",
        {"p50_seconds": _nearest_rank(50), "p95_seconds": _nearest_rank(95)},
    )
    totals = lag_counts.groupBy("community").agg(
        F.sum("count").alias("posts"),
        F.max("lag").alias("max_seconds"),
        sum_or_zero(F.when(F.col("lag") > late_threshold, F.col("count"))).alias(
            "late_posts"
        ),
    )
    return totals.join(percentiles, "community").select(
        "community", "posts", "p50_seconds", "p95_seconds", "max_seconds", "late_posts"
    )


def _nearest_rank(percentile: int) -> Callable[[Column], Column]:
    return lambda group_size: F.ceil(group_size * percentile / 100)
