"""Algorithms on undirected graphs.

``edge_list`` has one row per edge. Its first two columns are the endpoints, and an optional third is the weight. Every
step is an aggregation with map-side combine or a skew-aware join, and lineage is truncated with reliable checkpoints.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.operators.joins import Lookup, lookup_join
from wordtide.settings import ROWS_PER_CHUNK
from wordtide.storage import cached, materialize

_ITERATIONS_PER_CHECKPOINT = 4
_LEVELS_PER_CHECKPOINT = 32

# Reusing the hash function lets a leader keep its low hash and continue merging neighbours in later steps.
_STEPS_PER_HASH_FUNCTION = 8


def page_rank(
    edge_list: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its degree (``neighbours``), ``strength`` and weighted PageRank (``centrality``).

    Centralities are initialized to 1 and always sum to the number of nodes.
    """
    edges = materialize(_symmetrize_edges(edge_list))
    degree_exprs = F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
    nodes = Lookup(
        edges.groupBy("node").agg(*degree_exprs, F.lit(1.0).alias("centrality"))
    )
    destination = F.col("neighbour").alias("node")
    incoming_rank = F.sum(F.col("centrality") * F.col("weight") / F.col("strength"))
    centrality = (1 - damping + damping * incoming_rank).alias("centrality")

    ranks = nodes.table
    with _partition_edges(edges, nodes) as join_edges:
        for iteration in range(1, iterations + 1):
            ranks = (
                join_edges(ranks).groupBy(destination).agg(*degree_exprs, centrality)
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                ranks = materialize(ranks)
    return ranks


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list with its ``component`` (the minimum node id) and ``component_size``.

    Uses randomized contraction: each node merges into the lowest-hash node among itself and its neighbours. Each new
    hash function eliminates a constant fraction of the nodes, so even a long path takes a logarithmic number of steps.
    """
    edges = materialize(_symmetrize_edges(edge_list).drop("weight"))
    steps: list[Lookup] = []
    while not edges.isEmpty():
        seed = len(steps) // _STEPS_PER_HASH_FUNCTION
        min_hash_node = F.least(
            F.min(_hashed("neighbour", seed)), _hashed("node", seed)
        )["id"]
        leaders = Lookup(edges.groupBy("node").agg(min_hash_node.alias("leader")))
        contracted = _apply_pointer_jumping(
            _apply_pointer_jumping(edges, leaders, "node"), leaders, "neighbour"
        )
        edges = materialize(
            contracted.filter(F.col("node") != F.col("neighbour")).distinct()
        )
        steps.append(leaders)

    labels = (steps[0].table if steps else edges).select(
        "node", F.col("node").alias("label")
    )
    for start in range(0, len(steps), _ITERATIONS_PER_CHECKPOINT):
        for leaders in steps[start : start + _ITERATIONS_PER_CHECKPOINT]:
            labels = _apply_pointer_jumping(labels, leaders, "label")
        labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(labels, components, ["label"]).drop("label")


def find_nearest_roots(edge_list: DataFrame, roots: DataFrame) -> DataFrame:
    """Find the nearest ``root`` (smallest on a tie) and ``hops`` for each reachable ``node`` by multi-source BFS."""
    edges = materialize(_symmetrize_edges(edge_list).drop("weight"))
    frontier = Lookup(roots.toDF("node").select("node", F.col("node").alias("root")))
    prev_frontier = frontier
    levels = [frontier.table.withColumn("hops", F.lit(0))]
    hops = 0
    while frontier.row_count:
        # In an undirected graph, the frontier's neighbours can only be in the previous, current or next level.
        visited = frontier.table.union(prev_frontier.table).select(
            "node", F.lit(None).alias("root")
        )
        candidates = (
            frontier.join(edges, ["node"])
            .select(F.col("neighbour").alias("node"), "root")
            .union(visited)
        )
        nearest = candidates.groupBy("node").agg(
            F.min("root").alias("root"), F.bool_or(F.isnull("root")).alias("known")
        )
        prev_frontier = frontier
        frontier = Lookup(nearest.filter(~F.col("known")).drop("known"))
        hops = hops + 1
        levels.append(frontier.table.withColumn("hops", F.lit(hops)))
        if len(levels) == _LEVELS_PER_CHECKPOINT:
            levels = [materialize(reduce(DataFrame.union, levels))]
    return reduce(DataFrame.union, levels)


def _symmetrize_edges(edge_list: DataFrame) -> DataFrame:
    """Return each edge in both directions as ``node``, ``neighbour`` and ``weight``."""
    a, b, weight, *_ = *map(F.col, edge_list.columns), F.lit(1)
    directed_edges = (
        F.struct(src.alias("node"), dst.alias("neighbour"))
        for src, dst in ((a, b), (b, a))
    )
    return edge_list.select(F.inline(F.array(*directed_edges)), weight.alias("weight"))


@contextmanager
def _partition_edges(
    edges: DataFrame, nodes: Lookup
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Repartition and cache the edges once, and yield a function that joins one row per node to its edges.

    If the nodes can be broadcast, edges are partitioned by destination, so aggregating on it needs no shuffle.
    Otherwise they are partitioned by source, and the edges of high-degree nodes are salted.
    """
    if nodes.is_small:
        with cached(
            edges.repartition(max(edges.rdd.getNumPartitions(), 1), "neighbour")
        ) as partitioned:
            yield lambda values: partitioned.join(F.broadcast(values), "node")
        return
    num_salts = F.ceil(F.col("neighbours") / ROWS_PER_CHUNK.get(edges.sparkSession))
    edge_salt = F.pmod(F.xxhash64("neighbour"), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_edges = nodes.join(edges, ["node"]).select(
        *edges.columns, edge_salt.alias("piece")
    )
    with cached(salted_edges.repartition("node", "piece")) as partitioned:
        yield lambda values: partitioned.join(
            values.withColumn("piece", all_salts), ["node", "piece"]
        )


def _hashed(column: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("id")
    )


def _apply_pointer_jumping(df: DataFrame, leaders: Lookup, column: str) -> DataFrame:
    """Replace each node in ``column`` with its leader's leader, which converges much faster than a single hop."""
    for _ in range(2):
        joined = leaders.join(df, [column], "left", node=column)
        df = joined.withColumn(column, F.coalesce("leader", column)).select(df.columns)
    return df
