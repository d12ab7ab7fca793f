"""Readers for the named queries' corpus tables (``<folder>/<name>.parquet``), and the train/holdout label split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.storage import size_in_bytes

# A table below this size often has a single row group, so one task would process all of its text.
_SMALL_TABLE_BYTES = 16 << 20
_MIN_TASK_BYTES = 1 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning them across cores if the table is too small for a parallel scan."""
    docs = read_table(spark, folder, "documents")
    table_bytes = size_in_bytes(spark, f"{folder}/documents.parquet")
    num_partitions = min(
        spark.sparkContext.defaultParallelism, table_bytes // _MIN_TASK_BYTES
    )
    return (
        docs.repartition(num_partitions)
        if num_partitions > 1 and table_bytes < _SMALL_TABLE_BYTES
        else docs
    )


def held_out() -> Column:
    """Flag the holdout set: the third of documents whose labels must not be used for training."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias(
        "held_out"
    )


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label`` for the labelled documents outside the holdout set."""
    return (
        read_table(spark, folder, "labels")
        .filter(~held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )
