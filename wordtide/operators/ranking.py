"""Ranking operators that avoid shuffling an entire group or table into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.storage import materialize

Order = Sequence[Column | str]


def by_count(tie_breaker: str = "word") -> Order:
    """Return the standard sort order: ``count`` descending, then ``tie_breaker`` in code-point order."""
    return [F.desc("count"), F.asc(tie_breaker)]


def top(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task emits at most ``k`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame, keys: Sequence[Column | str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    The limit is applied within each input partition before groups are merged. Spark does this automatically up to
    its window group limit threshold; for a larger ``k`` it is done explicitly.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_source", F.spark_partition_id())
        df = _ranked_within(with_partition_id, [*keys, "_source"], order_by, k).drop(
            "_source", "rank"
        )
    return _ranked_within(df, keys, order_by, k)


def first_per_group(
    df: DataFrame, keys: Sequence[Column | str], order_by: Order
) -> DataFrame:
    """Return the first row of each group. Each input partition emits one row per group."""
    return _ranked_within(df, keys, order_by, 1, "_place").drop("_place")


def rank_all(df: DataFrame, order_by: Order, rank_col: str = "rank") -> DataFrame:
    """Assign consecutive global row numbers, starting at 1. ``order_by`` should produce no ties.

    Rows are sorted globally and numbered within each partition. Only the first ID and row count of each partition
    are collected to the driver, to compute the partition offsets.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_part": F.spark_partition_id(), rank_col: F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min(rank_col), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_rank = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_rank - first_id
        next_rank += row_count
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    )
    return sorted_df.withColumn(rank_col, F.col(rank_col) + partition_offset).drop(
        "_part"
    )


def with_previous_row(df: DataFrame, column: str) -> DataFrame:
    """Add the preceding row in ``column`` order as the struct ``previous``. Values of ``column`` must be unique."""
    numbered = rank_all(df, [column], "_place")
    lagged = numbered.select(
        (F.col("_place") + 1).alias("_place"), F.struct(*df.columns).alias("previous")
    )
    return numbered.join(lagged, "_place", "left").drop("_place")


def _ranked_within(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Order,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)
