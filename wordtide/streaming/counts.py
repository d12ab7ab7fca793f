"""Streaming keyword aggregations, updated incrementally as rows arrive."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    epoch_seconds,
    add_seconds,
    floor_timestamp,
)
from wordtide.functions.text import sanitized_words
from wordtide.operators.keywords import (
    StopWords,
    count_keywords,
    distinct_words,
    explode_keywords,
)
from wordtide.operators.messages import decode_valid_posts
from wordtide.operators.ranking import by_count, top_per_group
from wordtide.schema import TEXT_FIELDS
from wordtide.streaming.job import AggregateJob


class KeywordJob(AggregateJob):
    """Base class for keyword aggregations. Stop words must not change between runs that use the same ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, stop_words: StopWords):
        super().__init__(spark, folder)
        self.stop_words = stop_words

    def sanitized_keywords(
        self, posts: DataFrame, *keep_columns: Column | str
    ) -> DataFrame:
        """Return one row per keyword occurrence, tokenizing the posts as if they had been sanitized."""
        return explode_keywords(
            posts, self.stop_words, *keep_columns, tokens=sanitized_words(*TEXT_FIELDS)
        )


class RunningTotals(KeywordJob):
    """Aggregates a message stream into each keyword's all-time count and first and last arrival times."""

    columns = "word string, count bigint, first_arrived_at timestamp, last_arrived_at timestamp"
    key = ("word",)

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            self.sanitized_keywords(decode_valid_posts(stream), "arrived_at")
            .groupBy("word")
            .agg(
                F.count("*").alias("count"),
                F.min("arrived_at").alias("first_arrived_at"),
                F.max("arrived_at").alias("last_arrived_at"),
            )
        )


class HourlyCounts(KeywordJob):
    """Counts keywords in a message stream by post creation hour, for posts at most a day old on arrival.

    Set ``max_disorder`` if messages are known to be read at most that many seconds out of arrival order. A watermark
    then evicts finalized hours from the streaming state. Their counts remain in the result.
    """

    columns = "hour_start timestamp, word string, count bigint"
    key = ("hour_start", "word")

    MAX_AGE = DAY
    MAX_LEAD = HOUR

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_words: StopWords,
        max_disorder: int | None = None,
    ):
        super().__init__(spark, folder, stop_words)
        self.max_disorder = max_disorder

    def transform(self, stream: DataFrame) -> DataFrame:
        age_seconds = epoch_seconds("arrived_at") - F.col("created_utc")
        posts = decode_valid_posts(stream).filter(
            age_seconds.between(-self.MAX_LEAD, self.MAX_AGE)
        )
        posts = posts.withColumn(
            "created_at", F.timestamp_seconds(F.floor("created_utc"))
        )
        if self.max_disorder is not None:
            posts = posts.withWatermark(
                "created_at",
                f"{self.MAX_AGE + self.MAX_LEAD + self.max_disorder} seconds",
            )
        counts = (
            self.sanitized_keywords(posts, "created_at")
            .groupBy(F.window("created_at", "1 hour"), "word")
            .count()
        )
        return counts.select(F.col("window.start").alias("hour_start"), "word", "count")


class SlidingTopKeywords(KeywordJob):
    """Ranks the top ``k`` keywords in a post history stream over a 24-hour window that slides every six hours.

    Words are pre-aggregated once into six-hour panes, and each window sums four panes.
    """

    columns = "pane timestamp, word string, count bigint"
    key = ("pane", "word")

    PANE = 6 * HOUR

    def __init__(
        self, spark: SparkSession, folder: str, stop_words: StopWords, k: int = 20
    ):
        super().__init__(spark, folder, stop_words)
        self.k = k

    def transform(self, stream: DataFrame) -> DataFrame:
        return count_keywords(
            stream,
            self.stop_words,
            floor_timestamp("batch_at", self.PANE).alias("pane"),
        )

    def result(self) -> DataFrame:
        """Return the top ``k`` keywords for every window so far, including partial windows."""
        window_starts = F.array(
            *(add_seconds("pane", -offset) for offset in range(0, DAY, self.PANE))
        )
        panes = self.stored.read().withColumn("window_start", F.explode(window_starts))
        counts = panes.groupBy("window_start", "word").agg(
            F.sum("count").alias("count")
        )
        top_keywords = top_per_group(counts, ["window_start"], by_count(), self.k)
        return top_keywords.select("window_start", "rank", "word", "count")


class KeywordEpisodes(KeywordJob):
    """Sessionizes title keyword mentions in fetched posts into episodes, using a 30-minute inactivity gap.

    A session window would need a watermark to close episodes, after which a late mention could not merge two of
    them. The state instead aggregates fixed 30-minute buckets. No gap within a bucket can exceed the threshold, so
    merging consecutive buckets at most 30 minutes apart, from last mention to first, yields the exact episodes.
    """

    columns = "word string, slot timestamp, first_at timestamp, last_at timestamp, mentions bigint"
    key = ("word", "slot")

    SILENCE = 30 * MINUTE

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            explode_keywords(
                stream, self.stop_words, "fetched_at", tokens=distinct_words("title")
            )
            .groupBy("word", floor_timestamp("fetched_at", self.SILENCE).alias("slot"))
            .agg(
                F.min("fetched_at").alias("first_at"),
                F.max("fetched_at").alias("last_at"),
                F.count("*").alias("mentions"),
            )
        )

    def result(self, min_mentions: int = 3) -> DataFrame:
        """Return the episodes so far, including open ones. Each word's window partition has at most 48 rows per day."""
        word_window = Window.partitionBy("word").orderBy("slot")
        is_new_episode = F.col("first_at") > add_seconds(
            F.lag("last_at").over(word_window), self.SILENCE
        )
        return (
            self.stored.read()
            .withColumn("after_silence", is_new_episode)
            .withColumn("episode", F.count_if("after_silence").over(word_window))
            .groupBy("word", "episode")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("mentions").alias("mentions"),
            )
            .filter(F.col("mentions") >= min_mentions)
            .drop("episode")
        )
