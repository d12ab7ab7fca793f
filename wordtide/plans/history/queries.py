"""History jobs exposed as queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.common import sum_or_zero
from wordtide.operators.periods import (
    get_last_day_start,
    get_latest_batch,
    split_last_day,
)
from wordtide.plans.history import compaction, edits, identity, loading, withdrawals
from wordtide.plans.history.current_state import CurrentPosts, KeywordTotals
from wordtide.schema import POST_FIELDS
from wordtide.sources.history import ParquetTable
from wordtide.sources.tables import Tables
from wordtide.storage import scratch_folder


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full history with its declared schema."""
    return ParquetTable(spark, Tables(spark, data_dir).path("post_history")).read()


def latest_batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the latest batch across all files."""
    return get_latest_batch(parquet_scan(spark, data_dir))


def latest_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the most recently modified Parquet file in the curated zone."""
    reader = Tables(spark, data_dir)
    latest_df = loading.get_latest_file_rows(
        reader.read("zone_files"), reader.read("post_history")
    )
    return latest_df.select("file_path", *POST_FIELDS)


def parquet_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the last day's batches to a history partitioned by creation day and return per-partition totals."""
    history = Tables(spark, data_dir).read("post_history")
    is_last_day = F.col("batch_at") >= get_last_day_start(history, "batch_at")
    table = loading.HistoryByCreationDay(spark, scratch_folder(spark, "history"))
    table.append(history.filter(~is_last_day))
    table.append(history.filter(is_last_day))
    return (
        table.read(history.schema)
        .groupBy("created_day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_last_day).alias("second_append_rows"),
            F.count_distinct("batch_at").alias("batches"),
            sum_or_zero("score").alias("score_sum"),
        )
    )


def post_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last day's fetches on top of the earlier ones and return each post's current state."""
    posts = CurrentPosts(spark, scratch_folder(spark, "posts"))
    for fetches in split_last_day(
        Tables(spark, data_dir).read("submissions"), "fetched_at"
    ):
        posts.merge(fetches)
    return posts.read()


def keyword_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored keyword totals after merging the last day's new and edited posts."""
    reader = Tables(spark, data_dir)
    totals = KeywordTotals(spark, scratch_folder(spark, "totals"), reader.stop_words())
    for fetches in split_last_day(reader.read("submissions"), "fetched_at"):
        totals.merge(fetches)
    return totals.read()


def post_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each post's body with its validity interval, and read the table back."""
    versions = edits.build_body_versions(Tables(spark, data_dir).read("submissions"))
    table = ParquetTable(spark, scratch_folder(spark, "versions"))
    table.append(versions)
    return table.read(versions.schema)


def history_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history to one row per post."""
    return identity.deduplicate_posts(Tables(spark, data_dir).read("post_history"))


def batch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new and previously seen posts in each batch."""
    return identity.compute_batch_overlap(Tables(spark, data_dir).read("post_history"))


def history_without_withdrawn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the history with withdrawn posts removed from every batch."""
    history = Tables(spark, data_dir).read("post_history")
    return withdrawals.copy_without_withdrawn(
        history, f"{scratch_folder(spark, 'history')}/cleaned"
    )


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history's small files and return a per-day summary."""
    history = Tables(spark, data_dir).read("post_history")
    return compaction.summarize_compaction(
        compaction.compact(history, f"{scratch_folder(spark, 'history')}/compacted")
    )
