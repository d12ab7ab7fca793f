"""Message stream consumers that validate posts and write them to the raw and curated zones."""

from abc import abstractmethod
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import (
    MICROS_PER_SECOND,
    batch_label,
    format_run_label,
    floor_timestamp,
)
from wordtide.operators.keywords import StopWords, count_keywords
from wordtide.operators.messages import accepted, decode_messages, rejected
from wordtide.operators.posts import with_batch_timestamp, sanitize_posts
from wordtide.schema import MESSAGE_SCHEMA, POST_SCHEMA, POST_FIELDS
from wordtide.sources.history import ParquetTable
from wordtide.sources.report import KeywordReport
from wordtide.sources.snapshot import Snapshot
from wordtide.storage import cached
from wordtide.streaming.job import StreamJob


@dataclass(frozen=True)
class Intake:
    """Options for parsing and sanitizing ingested posts."""

    # Restrict title and body to ASCII letters, digits and spaces. This is lossy for most non-English text.
    sanitize: bool = True
    # Accept the string encodings of NaN and infinity that this package's publisher writes.
    allow_non_finite: bool = False


DEFAULT_INGEST = Intake()
INTERNAL_INGEST = Intake(allow_non_finite=True)
LOSSLESS_INGEST = Intake(sanitize=False, allow_non_finite=True)


class MessageConsumer(StreamJob):
    """Base consumer that decodes messages, writes invalid ones to ``rejects`` and passes valid posts to ``land``.

    ``consumed`` and ``rejected`` are per-instance message counters.
    """

    def __init__(
        self, spark: SparkSession, folder: str, options: Intake = DEFAULT_INGEST
    ):
        super().__init__(spark, folder)
        self.intake = options
        self.consumed = self.rejected = 0
        self.rejects = self.table("rejects", _get_reject_schema())
        self.snapshot = Snapshot(
            spark, f"{folder}/raw", multi_line=not options.sanitize
        )
        self.history = ParquetTable(spark, f"{folder}/history")

    @abstractmethod
    def land(self, posts: DataFrame, batch_id: int) -> None:
        """Write the valid posts of a micro-batch. Only called when ``posts`` is non-empty."""

    def transform(self, stream: DataFrame) -> DataFrame:
        decoded = decode_messages(stream, self.intake.allow_non_finite)
        # Null out valid payloads: they are no longer needed and would double the size of the cached micro-batch.
        return decoded.withColumn(
            "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            total_count, invalid_count = batch.agg(
                F.count("*"), F.count("reason")
            ).first()
            if invalid_count:
                self.rejects.write(rejected(batch), batch_id)
            if total_count > invalid_count:
                posts = accepted(batch)
                self.land(
                    sanitize_posts(posts) if self.intake.sanitize else posts, batch_id
                )
        self.consumed += total_count
        self.rejected += invalid_count


class PostLanding(MessageConsumer):
    """A single consumer run that overwrites the CSV snapshot with its posts, labeled by ``run_at``.

    If ``keep_history`` is set, the landed files are also read back as typed rows and appended to the history table
    as one batch. If ``table`` is given, they are registered in the catalog under that name.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_at: datetime,
        options: Intake = DEFAULT_INGEST,
        keep_history: bool = False,
        table: str | None = None,
    ):
        super().__init__(spark, folder, options)
        self.run_at = run_at
        self.keep_history = keep_history
        self.snapshot_table = table

    def land(self, posts: DataFrame, batch_id: int) -> None:
        label = format_run_label(self.run_at)
        self.snapshot.deliver(posts, label, batch_id)
        if self.snapshot_table:
            self.snapshot.register(self.snapshot_table)
        if self.keep_history:
            self.history.append_once(
                with_batch_timestamp(
                    self.snapshot.read_delivery(label, batch_id), self.run_at
                ),
                batch_id,
            )


class PostArchive(MessageConsumer):
    """Appends posts directly to the history table, with arrival time floored to ten minutes as ``batch_at``."""

    def land(self, posts: DataFrame, batch_id: int) -> None:
        self.history.append_once(
            posts.select(floor_timestamp("arrived_at").alias("batch_at"), *POST_FIELDS),
            batch_id,
        )


class TrendRefresh(PostArchive):
    """Archives posts, counts keywords per batch, and refreshes the snapshot and report from the latest batch.

    A micro-batch may span many ten-minute batches or only part of one, and may arrive out of order. If ``table`` is
    given, the snapshot is registered in the catalog under that name.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_words: StopWords,
        options: Intake = DEFAULT_INGEST,
        table: str | None = None,
    ):
        super().__init__(spark, folder, options)
        self.stop_words = stop_words
        self.snapshot_table = table
        self.report = KeywordReport(spark, f"{folder}/report")
        self._partial_counts = self.table(
            "counts", "batch_at timestamp, word string, count bigint"
        )

    def land(self, posts: DataFrame, batch_id: int) -> None:
        super().land(posts, batch_id)
        archived_posts = self.history.read_deliveries([batch_id])
        self._partial_counts.write(
            count_keywords(archived_posts, self.stop_words, "batch_at"), batch_id
        )

        latest_micros, latest_batch_ids = self.history.newest_deliveries()
        if batch_id in latest_batch_ids:
            is_latest = F.col("batch_at") == F.timestamp_micros(F.lit(latest_micros))
            label = format_run_label(
                datetime.fromtimestamp(latest_micros // MICROS_PER_SECOND, UTC)
            )
            self.snapshot.replace(
                self.history.read_deliveries(latest_batch_ids).filter(is_latest), label
            )
            if self.snapshot_table:
                self.snapshot.register(self.snapshot_table)
            counts = self._partial_counts.read_changes(*latest_batch_ids).filter(
                is_latest
            )
            self.report.replace(
                counts.groupBy("word").agg(F.sum("count").alias("count"))
            )

    def result(self) -> DataFrame:
        """Return keyword counts for every batch so far, as ``batch_label``, ``word`` and ``count``."""
        counts = (
            self._partial_counts.read()
            .groupBy("batch_at", "word")
            .agg(F.sum("count").alias("count"))
        )
        return counts.select(
            batch_label("batch_at").alias("batch_label"), "word", "count"
        )


class MessageTrace(StreamJob):
    """Records every message with its partition, its offset and the ``run_no`` that consumed it.

    Valid messages are written to ``posts`` with their decoded fields, and invalid ones to ``rejects`` with a reason.
    """

    def __init__(self, spark: SparkSession, folder: str, run_no: int):
        super().__init__(spark, folder)
        self.run_no = run_no
        self.posts = self.table(
            "posts", f"{MESSAGE_SCHEMA.toDDL()}, {POST_SCHEMA.toDDL()}, run_no int"
        )
        self.rejects = self.table("rejects", f"{_get_reject_schema()}, run_no int")

    def transform(self, stream: DataFrame) -> DataFrame:
        return decode_messages(stream).withColumn("run_no", F.lit(self.run_no))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.posts.write(
                batch.filter(F.isnull("reason")).drop("reason", "bad_field"), batch_id
            )
            self.rejects.write(rejected(batch), batch_id)

    def result(self) -> DataFrame:
        """Return every message so far with its ``outcome``: ``stored`` or ``rejected``."""
        metadata_columns = "partition_no", "offset_no", "message_id", "run_no"
        stored_messages, rejected_messages = (
            table.read().select(
                *metadata_columns, F.lit(outcome).alias("outcome"), "payload"
            )
            for table, outcome in ((self.posts, "stored"), (self.rejects, "rejected"))
        )
        return stored_messages.union(rejected_messages)


def _get_reject_schema() -> str:
    return f"{MESSAGE_SCHEMA.toDDL()}, reason string, bad_field string"
