"""Streaming jobs that detect new posts and late-arriving messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import DAY, valid_epoch_or_null
from wordtide.operators.messages import decode_valid_posts
from wordtide.operators.ordered import OrderedGroups, max_of
from wordtide.schema import POST_KEY_FIELDS
from wordtide.storage import materialize
from wordtide.streaming.job import AggregateJob, StreamJob, deduplicate_stream


class NewPosts(AggregateJob):
    """Deduplicates the message stream, appending each post once, in the first micro-batch that contains it."""

    columns = "title string, created_utc double, message_id bigint"
    key = ()

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            decode_valid_posts(stream),
            POST_KEY_FIELDS,
            F.min("message_id").alias("message_id"),
        )


class LatePosts(StreamJob):
    """Detects messages whose post was created more than ``tolerance`` seconds before their partition's watermark.

    The watermark is the latest creation time at any lower offset. A topic has few partitions, so each is scanned in
    parallel blocks rather than by one stateful task, and the watermarks are stored in a table.
    """

    def __init__(self, spark: SparkSession, folder: str, tolerance: int = DAY):
        super().__init__(spark, folder)
        self.tolerance = tolerance
        self.marks = self.table(
            "marks", "partition_no bigint, created_utc double", key=["partition_no"]
        )
        self.late = self.table(
            "late",
            "message_id bigint, partition_no bigint, created_utc double, seconds_behind double",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_df = decode_valid_posts(stream).filter(
            valid_epoch_or_null(F.col("created_utc")).isNotNull()
        )
        return valid_df.select("message_id", "partition_no", "offset_no", "created_utc")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # A stored watermark has a null offset, so it sorts before its partition's messages.
        df = materialize(
            batch_df.unionByName(
                self.marks.read(before=batch_id), allowMissingColumns=True
            )
        )
        ordered = OrderedGroups.cut(
            df, ["partition_no"], [F.asc_nulls_first("offset_no"), "created_utc"]
        )
        late_df = (
            ordered.with_preceding(mark=max_of(F.col("created_utc")))
            .rows.withColumn("seconds_behind", F.col("mark") - F.col("created_utc"))
            .filter(F.col("seconds_behind") > self.tolerance)
        )
        self.late.write(late_df.drop("offset_no", "mark"), batch_id)
        self.marks.write(
            df.groupBy("partition_no").agg(F.max("created_utc").alias("created_utc")),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the late messages detected so far, each with its lag behind the watermark in seconds."""
        return self.late.read()
