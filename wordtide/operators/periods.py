"""Filters relative to the latest timestamp in a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import DAY, floor_timestamp


def get_max_timestamp(df: DataFrame, column: str) -> Column:
    """Return the maximum timestamp in ``column`` (null if empty) as a literal, to allow predicate pushdown."""
    return F.timestamp_micros(
        F.lit(df.agg(F.unix_micros(F.max(column))).first()[0]).cast("bigint")
    )


def get_latest_batch(history: DataFrame) -> DataFrame:
    """Return all rows with the latest ``batch_at``, even if they span multiple files."""
    return history.filter(F.col("batch_at") == get_max_timestamp(history, "batch_at"))


def split_last_day(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows before its latest UTC day and the rows on that day."""
    last_day_start = get_last_day_start(df, column)
    return df.filter(F.col(column) < last_day_start), df.filter(
        F.col(column) >= last_day_start
    )


def get_last_day_start(df: DataFrame, column: str) -> Column:
    """Return the maximum timestamp in ``column``, truncated to the start of its UTC day."""
    return floor_timestamp(get_max_timestamp(df, column), DAY)
