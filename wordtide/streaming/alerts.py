"""Streaming alerts for post score milestones and keyword spikes."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import HOUR, floor_timestamp
from wordtide.operators.joins import Lookup
from wordtide.operators.keywords import StopWords, count_keywords
from wordtide.storage import materialize
from wordtide.streaming.counts import KeywordJob
from wordtide.streaming.job import AggregateJob, micro_batch_time


class ScoreAlerts(AggregateJob):
    """Consumes fetches and emits one alert per post and milestone, for the earliest fetch whose score reaches it.

    An alert is updated only if an even earlier fetch arrives late.
    """

    columns = "post_id bigint, milestone int, reached_at timestamp, score bigint, community string"
    key = ("post_id", "milestone")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        milestones: Sequence[int] = (10, 100, 1000),
    ):
        super().__init__(spark, folder)
        self.milestones = list(milestones)

    def transform(self, stream: DataFrame) -> DataFrame:
        fetch = F.struct(
            F.col("fetched_at").alias("reached_at"), "seen_at", "score", "community"
        )
        return (
            stream.withColumn("seen_at", micro_batch_time())
            .withColumn("milestone", F.explode(F.lit(self.milestones)))
            .filter(F.col("score") >= F.col("milestone"))
            .groupBy(*self.key)
            .agg(F.min(fetch).alias("earliest"), F.max("seen_at").alias("last_seen_at"))
            .filter(F.col("earliest.seen_at") == F.col("last_seen_at"))
            .select(
                *self.key, "earliest.reached_at", "earliest.score", "earliest.community"
            )
        )


class SpikeAlerts(KeywordJob):
    """Consumes history rows and flags hours in which a keyword's count is at least ``factor`` times its baseline.

    The baseline is the keyword's average hourly count in ``history``, over the hours that contain any data.
    """

    columns = "hour_start timestamp, word string, count bigint, usual_count double"
    key = ("hour_start", "word")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_words: StopWords,
        history: DataFrame,
        factor: int = 5,
        min_count: int = 5,
    ):
        super().__init__(spark, folder, stop_words)
        self.history = history
        self.factor = factor
        self.min_count = min_count

    def transform(self, stream: DataFrame) -> DataFrame:
        hourly_counts = count_keywords(
            stream,
            self.stop_words,
            floor_timestamp("batch_at", HOUR).alias("hour_start"),
        )
        return hourly_counts.filter(F.col("count") >= self.min_count)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        baseline_lookup, num_hours = self._baseline
        historical_count = F.zeroifnull("stored")
        spikes_df = (
            baseline_lookup.join(
                materialize(batch_df), ["word"], "left", count="stored"
            )
            .filter(F.col("count") * num_hours >= historical_count * self.factor)
            .select(
                "hour_start",
                "word",
                "count",
                (historical_count / num_hours).alias("usual_count"),
            )
        )
        super().store(spikes_df, batch_id)

    @cached_property
    def _baseline(self) -> tuple[Lookup, int]:
        num_hours = (
            self.history.select(floor_timestamp("batch_at", HOUR)).distinct().count()
        )
        return Lookup(count_keywords(self.history, self.stop_words)), max(num_hours, 1)
