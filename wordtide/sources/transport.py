"""Message transports between publisher and consumer: a Kafka topic or a directory of JSON Lines files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.sources.journal import Journal
from wordtide.storage import exists, materialize, small_frame, staged

_LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
}

# Number of low bits of a message ID that hold the offset. The high bits hold the partition.
_OFFSET_BITS = 48

_JSON_LINE_SCHEMA = "partition_no bigint, offset_no bigint, payload string"


class Transport(Protocol):
    """Interface for publishing and subscribing to messages."""

    def publish(
        self, messages: DataFrame, delivery_id: str, order: Sequence[str] = ()
    ) -> None:
        """Send each ``payload`` as one unkeyed message. ``delivery_id`` identifies this batch of messages.

        Messages with a ``partition_no`` go to that partition, sorted by ``order``. Otherwise the transport picks one.
        """

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a stream of all messages, with the columns of ``schema.MESSAGE_SCHEMA``."""


@dataclass(frozen=True)
class FolderTransport:
    """A file-based topic: one subdirectory per delivery, and one JSON line per message with its partition and offset.

    Offsets in each partition are contiguous and start at 0. Publishing a delivery is atomic and idempotent.
    Concurrent publishers are not supported. ``max_bytes`` limits the micro-batch size when consuming a backlog.
    """

    folder: str
    partitions: int = 8
    max_bytes: int | None = None

    def publish(
        self, messages: DataFrame, delivery_id: str, order: Sequence[str] = ()
    ) -> None:
        spark = messages.sparkSession
        target_path = f"{self.folder}/{delivery_id}"
        if exists(spark, target_path):
            return
        # Offsets are reserved before the write and reused if their delivery was never committed.
        journal = Journal(spark, f"{self.folder}/_offsets")
        start_offsets = {}
        if last_entry := journal.last():
            start_offsets = last_entry[
                (
                    "ends"
                    if exists(spark, f"{self.folder}/{last_entry['delivery']}")
                    else "starts"
                )
            ]
        output_df, end_offsets = self._placed(messages, order, start_offsets)
        journal.append(delivery=delivery_id, starts=start_offsets, ends=end_offsets)
        with staged(spark, target_path) as staging_path:
            output_df.write.json(staging_path, lineSep="\n", ignoreNullFields=False)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        rate_limits = {"maxBytesPerTrigger": self.max_bytes} if self.max_bytes else {}
        return self._messages(spark.readStream.options(**rate_limits))

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all messages published so far as a batch DataFrame."""
        return self._messages(spark.read)

    def _messages(self, reader) -> DataFrame:
        df = reader.json(self.folder, _JSON_LINE_SCHEMA, recursiveFileLookup=True)
        arrived_at = F.col("_metadata.file_modification_time").alias("arrived_at")
        return df.select(
            *_build_position_columns(F.col("partition_no"), F.col("offset_no")),
            arrived_at,
            "payload",
        )

    def _placed(
        self, df: DataFrame, order: Sequence[str], start_offsets: dict[str, int]
    ) -> tuple[DataFrame, dict]:
        """Assign offsets from ``start_offsets`` and return the messages along with each partition's end offset.

        Within a task, each topic partition's messages are contiguous, so only per-range statistics are collected.
        """
        if "partition_no" in df.columns:
            df = df.orderBy("partition_no", *order)
        else:
            df = df.withColumn("partition_no", F.spark_partition_id() % self.partitions)
        range_keys = F.col("partition_no").cast("bigint"), F.spark_partition_id().alias(
            "task"
        )
        numbered_df = materialize(
            df.select(
                *range_keys, F.monotonically_increasing_id().alias("number"), "payload"
            )
        )

        end_offsets, shifts = dict(start_offsets), []
        ranges_df = numbered_df.groupBy("partition_no", "task").agg(
            F.min("number"), F.count("*")
        )
        for partition, task, first_row_id, row_count in sorted(ranges_df.collect()):
            start_offset = end_offsets.get(str(partition), 0)
            shifts.append((partition, task, start_offset - first_row_id))
            end_offsets[str(partition)] = start_offset + row_count
        shifts_df = small_frame(
            numbered_df.sparkSession,
            "partition_no bigint, task int, shift bigint",
            shifts,
        )
        joined = numbered_df.join(F.broadcast(shifts_df), ["partition_no", "task"])
        return (
            joined.select(
                "partition_no",
                (F.col("number") + F.col("shift")).alias("offset_no"),
                "payload",
            ),
            end_offsets,
        )


@dataclass(frozen=True)
class KafkaTransport:
    """A Kafka topic, accessed over SASL_SSL if a username is given. Requires Spark's Kafka connector.

    Delivery is at-least-once: a retried task can publish duplicates. ``options`` are passed through to the
    connector, e.g. ``maxOffsetsPerTrigger`` to limit the micro-batch size when consuming a backlog.
    """

    bootstrap_servers: str
    topic: str
    username: str | None = None
    password: str = field(default="", repr=False)
    mechanism: str = "SCRAM-SHA-512"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def connection_options(self) -> dict[str, str]:
        """Return the connector options shared by reads and writes."""
        options = {"kafka.bootstrap.servers": self.bootstrap_servers}
        if self.username is not None:
            credentials = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
            options["kafka.security.protocol"] = "SASL_SSL"
            options["kafka.sasl.mechanism"] = self.mechanism
            options["kafka.sasl.jaas.config"] = (
                f"{_LOGIN_MODULES[self.mechanism]} required {credentials};"
            )
        return {**options, **self.options}

    def publish(
        self, messages: DataFrame, delivery_id: str, order: Sequence[str] = ()
    ) -> None:
        records = to_kafka_records(messages, order)
        records.write.format("kafka").options(
            topic=self.topic, **self.connection_options()
        ).save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.connection_options())
        return from_kafka_records(
            reader.options(subscribe=self.topic, startingOffsets="earliest").load()
        )


def to_kafka_records(messages: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Convert messages to rows for Spark's Kafka sink. Kafka only preserves order within a single producer task."""
    value = F.col("payload").alias("value")
    if "partition_no" not in messages.columns:
        return messages.select(value)
    if order:
        messages = messages.repartition("partition_no").sortWithinPartitions(*order)
    return messages.select(value, F.col("partition_no").cast("int").alias("partition"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to ``schema.MESSAGE_SCHEMA``."""
    return records.select(
        *_build_position_columns(F.col("partition").cast("bigint"), F.col("offset")),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


def _build_position_columns(partition: Column, offset: Column) -> list[Column]:
    message_id = F.shiftleft(partition, _OFFSET_BITS) + offset
    return [
        message_id.alias("message_id"),
        partition.alias("partition_no"),
        offset.alias("offset_no"),
    ]


def _quote_jaas_value(value: str) -> str:
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
