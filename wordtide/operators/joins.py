"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from wordtide.functions.common import sum_or_zero
from wordtide.settings import BROADCAST_THRESHOLD_BYTES, SALT_BUCKETS
from wordtide.storage import materialize

_SALT = "_salt"
_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


class Lookup:
    """A lookup table with few rows per key, materialized and sized once for joins with skewed data.

    A table within the broadcast threshold is broadcast. A larger one is replicated once per salt bucket, and each
    key's rows are spread across the replicas. A few buckets are enough: both sides are then shuffled for this join
    alone, a plan shape that lets adaptive query execution split any remaining skewed partitions. Pass
    ``salted=False`` to skip salting when the joined rows have unique keys.
    """

    def __init__(self, table: DataFrame, salted: bool = True):
        self.table = materialize(table)
        self.salted = salted
        row_bytes = sum(map(_field_bytes, table.schema), F.lit(_ROW_OVERHEAD_BYTES))
        self.row_count, size_bytes = self.table.agg(
            F.count("*"), sum_or_zero(row_bytes)
        ).first()
        self.is_small = size_bytes <= BROADCAST_THRESHOLD_BYTES.get(table.sparkSession)

    def join(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner", **renames: str
    ) -> DataFrame:
        """Join ``df`` (the left side) to the lookup table, after renaming table columns as ``old="new"``.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        """
        table = self.table.withColumnsRenamed(renames)
        if self.is_small:
            return df.join(F.broadcast(table), list(keys), how)
        if not self.salted:
            return df.join(table, list(keys), how)
        num_salts = SALT_BUCKETS.get(df.sparkSession)
        # Salting by input partition also spreads duplicate rows, which a hash of their values would keep together.
        salt = F.spark_partition_id() % num_salts
        replicated = table.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        return (
            df.withColumn(_SALT, salt).join(replicated, [*keys, _SALT], how).drop(_SALT)
        )


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``table`` through a single-use ``Lookup``."""
    return Lookup(table).join(df, keys, how)


def _field_bytes(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        value = F.to_json(value)
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return F.lit(_FIELD_BYTES)
    return F.coalesce(F.octet_length(value), F.lit(0)) + _FIELD_BYTES
