"""Tiled comparison of bucket members across components, with bounded task sizes and no materialized pairs.

Each member has a ``bucket``, a ``key`` and its currently known ``component``. The ``outsiders`` are the members not in
a bucket's largest component. Tile (i, j) pairs shard i of the outsiders (the probe side) with shard j of all members
(the build side), so members of the largest component are never compared with each other.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.arrays import changes, group_bounds
from wordtide.llm.batches import columns_to_numpy
from wordtide.storage import stored

TILE_KEYS = ("bucket", "i", "j")


def find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return each multi-component ``bucket`` with its ``size``, ``largest`` component and ``outsiders`` count."""
    component_sizes = members.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        F.max_by("component", "count").alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return stored(bucket_stats.filter("outsiders > 0"))


def assign_tiles(
    members: DataFrame, bucket_stats: DataFrame, payloads: DataFrame, shard_size: int
) -> DataFrame:
    """Join members of the buckets in ``bucket_stats`` to ``payloads`` and emit one row per assigned tile and side."""
    shard_id, all_shards = {}, {}
    for axis, count_col in (("i", "outsiders"), ("j", "size")):
        num_shards = F.ceil(F.col(count_col) / shard_size)
        shard_id[axis], all_shards[axis] = F.pmod(
            F.xxhash64("key"), num_shards
        ), F.sequence(F.lit(0), num_shards - 1)
    probe_tiles = F.transform(
        all_shards["j"], lambda j: _place(shard_id["i"], j, probes=True)
    )
    build_tiles = F.transform(
        all_shards["i"], lambda i: _place(i, shard_id["j"], probes=False)
    )
    tiles = F.when(
        F.col("component") != F.col("largest"), F.concat(probe_tiles, build_tiles)
    ).otherwise(build_tiles)
    joined = (
        members.select("bucket", "key", "component")
        .join(bucket_stats, "bucket")
        .join(payloads, "key")
    )
    return joined.select("bucket", "component", *payloads.columns, F.inline(tiles))


def iter_tile_sides(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the probe-side and build-side row indices of each tile in a batch."""
    (probes,) = columns_to_numpy(tiles, "probes")
    for start, end in zip(
        *group_bounds(changes(*columns_to_numpy(tiles, *TILE_KEYS))), strict=True
    ):
        rows = np.arange(start, end)
        yield rows[probes[rows]], rows[~probes[rows]]


def _place(i: Column, j: Column, probes: bool) -> Column:
    return F.struct(i.alias("i"), j.alias("j"), F.lit(probes).alias("probes"))
