"""Base classes for streaming jobs: checkpointing, idempotent writes, and one-off or scheduled triggers."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.sources.versioned import VersionedTable
from wordtide.storage import exists, touch


class StreamJob(ABC):
    """Base class for streaming jobs that write each micro-batch under its batch ID.

    Spark commits a micro-batch only after ``store`` returns, and replays an uncommitted one with the same ID and
    rows. Output is therefore exactly-once across restarts.
    """

    output_mode: ClassVar[str] = "append"
    # Compaction interval in micro-batches: one day at a ten-minute trigger interval.
    compact_every: ClassVar[int] = 144

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._tables: list[VersionedTable] = []

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as ``"10 minutes"``, or ``availableNow`` if unset."""
        checkpoint_path = f"{self.folder}/progress"
        marker_path = f"{self.folder}/_started"
        if exists(self.spark, marker_path) and not exists(self.spark, checkpoint_path):
            raise ValueError(
                f"{checkpoint_path} is gone; starting again would reuse the batch ids of the stored outputs"
            )
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        query = writer.start(checkpointLocation=checkpoint_path)
        touch(self.spark, marker_path)
        return query

    def drain(self, stream: DataFrame) -> Self:
        """Process the input that has arrived since the last run, then stop."""
        self.start(stream).awaitTermination()
        return self

    def table(self, name: str, schema: str, key: Sequence[str] = ()) -> VersionedTable:
        """Declare an output table that is compacted periodically as the job runs."""
        self._tables.append(
            VersionedTable(self.spark, f"{self.folder}/{name}", schema, key)
        )
        return self._tables[-1]

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        self.store(batch, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            for table in self._tables:
                table.compact()


class AggregateJob(StreamJob):
    """A streaming aggregation that upserts changed rows into the ``stored`` table.

    Spark partially aggregates within each task before shuffling to the state store, so hot keys do not cause skew.
    Unless a subclass sets a watermark, late rows are always counted.
    """

    output_mode = "update"
    columns: ClassVar[str]
    key: ClassVar[Sequence[str]]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.stored = self.table("stored", self.columns, self.key)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.stored.write(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the result for all input processed so far."""
        return self.stored.read()


def micro_batch_time() -> Column:
    """Return a timestamp identifying the micro-batch in an aggregation. Spark logs it, so it is stable on replay."""
    return F.current_timestamp()


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the first micro-batch that contains it. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a key to one task; an aggregation combines them map-side first.
    """
    is_new = (F.min("_seen_at") == F.max("_seen_at")).alias("_is_new")
    aggregated = (
        stream.withColumn("_seen_at", micro_batch_time())
        .groupBy(*key)
        .agg(is_new, *aggregates)
    )
    return aggregated.filter("_is_new").drop("_is_new")
