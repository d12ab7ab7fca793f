"""Running aggregates, as-of joins and exact quantiles over groups of any size.

A window function processes each group in a single task. These operators instead range-partition each group into
blocks that are scanned in parallel, then merge each block with a one-row aggregate of the preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.operators.ranking import Order
from wordtide.storage import materialize

BLOCK = "_block"


@dataclass(frozen=True)
class AssociativeAggregate:
    """An associative aggregate of ``value``. ``merge`` combines two partial results, either of which may be null."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_of(value: Column) -> AssociativeAggregate:
    """Build a sum aggregate that returns 0 for empty input."""
    return AssociativeAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def max_of(value: Column) -> AssociativeAggregate:
    """Build a max aggregate that ignores nulls."""
    return AssociativeAggregate(value, F.max, F.greatest)


def min_of(value: Column) -> AssociativeAggregate:
    """Build a min aggregate that ignores nulls."""
    return AssociativeAggregate(value, F.min, F.least)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys``, with a ``BLOCK`` column that is non-decreasing when sorted by ``order``."""

    blocks: DataFrame
    keys: Sequence[str]
    order: Order
    single_block: bool = False

    @classmethod
    def cut(cls, df: DataFrame, keys: Sequence[str], order: Order) -> Self:
        """Range-partition ``df`` into evenly sized blocks, regardless of group size."""
        partitioned = df.repartitionByRange(*keys, *order)
        # Range bounds are sampled, so materialize the blocks to keep them consistent across both reads.
        blocks = materialize(partitioned.withColumn(BLOCK, F.spark_partition_id()))
        return cls(blocks, keys, order, single_block=blocks.rdd.getNumPartitions() <= 1)

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop(BLOCK)

    def with_preceding(self, **aggs: AssociativeAggregate) -> Self:
        """Add one column per aggregate, computed over the group's preceding rows and excluding the current row."""
        partition_cols = [BLOCK, *self.keys]
        preceding_rows = _preceding_rows_window(partition_cols, self.order)
        scanned = self.blocks.withColumns(
            {
                name: agg.aggregate(agg.value).over(preceding_rows)
                for name, agg in aggs.items()
            }
        )
        if self.single_block:
            prefix_aggs = dict.fromkeys(aggs, F.lit(None))
        else:
            scanned = scanned.join(self._carried(aggs), partition_cols, "left")
            prefix_aggs = {name: F.col("_carried")[name] for name in aggs}
        merged = {
            name: agg.merge(prefix_aggs[name], F.col(name))
            for name, agg in aggs.items()
        }
        return replace(self, blocks=scanned.withColumns(merged).drop("_carried"))

    def _carried(self, aggs: Mapping[str, AssociativeAggregate]) -> DataFrame:
        """For each block after a group's first, return the aggregates over that group's preceding blocks."""
        partial_aggs = self.blocks.groupBy(BLOCK, *self.keys).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
        )
        preceding_blocks = _preceding_rows_window(self.keys, [BLOCK])
        prefix_aggs = (
            agg.aggregate(F.col(name)).over(preceding_blocks).alias(name)
            for name, agg in aggs.items()
        )
        return (
            partial_aggs.withColumns(
                {
                    "_carried": F.struct(*prefix_aggs),
                    "_before": F.count("*").over(preceding_blocks),
                }
            )
            .filter(F.col("_before") > 0)
            .select(BLOCK, *self.keys, "_carried")
        )


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    at: Column,
    fact_time: str,
    forward: bool = False,
) -> DataFrame:
    """Add a ``match`` struct to each probe row, holding the latest fact with the same keys and ``fact_time <= at``.

    With ``forward``, match the earliest fact with ``fact_time >= at``. Ties are broken by the remaining fact
    columns. ``match`` is null if no fact qualifies. Both sides are unioned and scanned together, which avoids
    generating probe-fact pairs.
    """
    value_cols = [name for name in facts.columns if name not in (*keys, fact_time)]
    merged = facts.select(
        *keys,
        F.col(fact_time).alias("_at"),
        F.struct(fact_time, *value_cols).alias("_fact")
    ).unionByName(probes.withColumn("_at", at), allowMissingColumns=True)
    time_order = F.desc("_at") if forward else F.asc("_at")
    # Facts sort before probes with the same timestamp; the hash lets rows with equal timestamps span blocks.
    order = [time_order, F.col("_fact").isNull(), F.xxhash64(*merged.columns)]
    nearest_fact = (min_of if forward else max_of)(F.col("_fact"))
    scanned = (
        OrderedGroups.cut(merged, keys, order).with_preceding(match=nearest_fact).rows
    )
    return scanned.filter(F.col("_fact").isNull()).select(*probes.columns, "match")


def order_statistics(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Select exact values by their ascending, 1-based rank within each group.

    ``histogram`` has a ``count`` per group and value, and is read twice. ``rank_fns`` maps each output column
    to a function that computes the target rank from the group size.
    """
    group_sizes = histogram.groupBy(*keys).agg(F.sum("count").alias("_size"))
    # The group size row has a null value, so it sorts first and the scan propagates it to every row without a join.
    merged = histogram.select(*keys, value, "count").unionByName(
        group_sizes, allowMissingColumns=True
    )
    scanned = OrderedGroups.cut(
        merged, keys, [F.asc_nulls_first(value)]
    ).with_preceding(_smaller=sum_of(F.col("count")), _total=max_of(F.col("_size")))

    def value_at_rank(rank: Column) -> Column:
        return F.max(
            F.when((rank - F.col("_smaller")).between(1, F.col("count")), F.col(value))
        )

    agg_exprs = (
        value_at_rank(rank_fn(F.col("_total"))).alias(name)
        for name, rank_fn in rank_fns.items()
    )
    return scanned.rows.groupBy(*keys).agg(*agg_exprs)


def _preceding_rows_window(keys: Sequence[str], order: Order):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
