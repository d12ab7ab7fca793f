"""Small-file compaction for the history table, partitioned by day."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import utc_day
from wordtide.schema import POST_FIELDS, TEXT_FIELDS
from wordtide.sources.history import ParquetTable

TARGET_FILE_BYTES = 512 << 20

# Estimated row size in compressed Parquet: a fraction of the text size plus a fixed overhead for numeric columns.
_TEXT_COMPRESSION_RATIO = 0.5
_STORED_BYTES_PER_ROW = 24


def compact(
    history: DataFrame,
    folder: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
    codec: str = "snappy",
) -> DataFrame:
    """Compact the history into a new ``folder`` partitioned by ``batch_day``, validate row counts and return the copy.

    Each day's file count is based on its estimated size and capped at its source file count. Each file is
    written by its own task, so large partitions are written in parallel.
    """
    dated_df = history.withColumn("batch_day", utc_day("batch_at"))
    row_bytes = (
        F.octet_length(F.concat_ws("", *TEXT_FIELDS)) * _TEXT_COMPRESSION_RATIO
        + _STORED_BYTES_PER_ROW
    )
    day_stats = (
        dated_df.groupBy("batch_day")
        .agg(F.count("*"), F.count_distinct("file_id"), F.sum(row_bytes))
        .collect()
    )

    map_entries, total_files = [], 0
    for day, _, files_before, estimated_bytes in day_stats:
        num_files = min(files_before, ceil(estimated_bytes / target_file_bytes))
        map_entries.append(f"DATE '{day}', array({total_files}, {num_files})")
        total_files += num_files
    file_range = F.expr(f"map({', '.join(map_entries)})").cast("map<date, array<int>>")[
        F.col("batch_day")
    ]
    # Salt the hash with the input partition ID so that heavily duplicated rows do not all land in one file.
    row_hash = F.xxhash64(F.spark_partition_id(), *history.columns)
    (
        dated_df.withColumn(
            "_file_no", (file_range[0] + F.pmod(row_hash, file_range[1])).cast("int")
        )
        .repartitionById(max(total_files, 1), F.col("_file_no"))
        .drop("_file_no")
        .write.parquet(folder, partitionBy="batch_day", compression=codec)
    )

    compacted = ParquetTable(history.sparkSession, folder).read(dated_df.schema)
    expected = {day: row_count for day, row_count, _, _ in day_stats}
    actual = dict(compacted.groupBy("batch_day").count().collect())
    if actual != expected:
        mismatches = sorted(
            str(day)
            for day in expected.keys() | actual.keys()
            if expected.get(day) != actual.get(day)
        )
        raise RuntimeError(
            f"the compacted copy in {folder} differs from its source on {mismatches}"
        )
    return compacted


def summarize_compaction(compacted: DataFrame) -> DataFrame:
    """Return per-day file counts before and after compaction, plus the metrics compaction must preserve."""
    per_file = compacted.groupBy(
        "batch_day", "file_id", F.input_file_name().alias("path")
    ).agg(
        F.count("*").alias("row_count"),
        F.sum(F.length(F.concat_ws("", *TEXT_FIELDS))).alias("text_chars"),
    )
    totals = per_file.groupBy("batch_day").agg(
        F.count_distinct("file_id").alias("files_before"),
        F.count_distinct("path").alias("files_after"),
        F.sum("row_count").alias("row_count"),
        F.sum("text_chars").alias("text_chars"),
    )
    distinct_df = compacted.select("batch_day", "batch_at", *POST_FIELDS).distinct()
    return totals.join(
        distinct_df.groupBy("batch_day").agg(F.count("*").alias("distinct_rows")),
        "batch_day",
    ).select(
        "batch_day",
        "files_before",
        "row_count",
        "distinct_rows",
        "text_chars",
        "files_after",
    )
