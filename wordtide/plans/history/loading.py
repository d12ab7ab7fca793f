"""Two partitioning schemes for the history table, and load reconciliation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from wordtide.functions.clock import creation_day
from wordtide.functions.common import sum_or_zero
from wordtide.sources.history import ParquetTable, is_data_file, latest_file


class HistoryByCreationDay:
    """History partitioned for queries by creation date. Late-arriving posts add files to existing partitions."""

    def __init__(self, spark: SparkSession, folder: str, codec: str = "snappy"):
        self.table = ParquetTable(spark, folder, ["created_day"], codec)

    def append(self, posts: DataFrame) -> None:
        self.table.append(
            posts.withColumn("created_day", creation_day(F.col("created_utc")))
        )

    def read(self, schema: StructType) -> DataFrame:
        return self.table.read(
            StructType([*schema, StructField("created_day", DateType())])
        )


class HistoryByBatch:
    """History partitioned by batch for idempotent loads. A reload overwrites any complete or partial earlier copy."""

    # Epoch microseconds keep partition folder names independent of the time zone.
    _KEY = "batch_micros"

    def __init__(self, spark: SparkSession, folder: str, codec: str = "snappy"):
        self.table = ParquetTable(spark, folder, [self._KEY], codec)

    def deliver(self, batches: DataFrame) -> None:
        """Overwrite the partitions for any number of complete batches in one write, leaving the rest untouched."""
        self.table.replace_partitions(
            batches.withColumn(self._KEY, F.unix_micros("batch_at"))
        )

    def read(self, schema: StructType) -> DataFrame:
        return self.table.read(schema)


def compute_batch_totals(history: DataFrame) -> DataFrame:
    """Return the row count, source file count and total score for each batch."""
    return history.groupBy("batch_at").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("file_id").alias("source_files"),
        sum_or_zero("score").alias("score_sum"),
    )


def get_latest_file_rows(
    listing: DataFrame, history: DataFrame, prefix: str = "curated/"
) -> DataFrame:
    """Return the history rows from the most recently modified data file in ``listing``, with its ``file_path``."""
    latest_entry = (
        latest_file(listing.filter(is_data_file(prefix)))
        .select("file_id", "file_path")
        .first()
    )
    file_id, file_path = latest_entry or (None, None)
    return history.filter(F.col("file_id") == F.lit(file_id)).withColumn(
        "file_path", F.lit(file_path).cast("string")
    )
