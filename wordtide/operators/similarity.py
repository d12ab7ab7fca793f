"""Exact k-nearest-neighbour search over sparse, non-negative vectors, using prefix filtering with L2 norm bounds.

A naive self-join on feature would produce every pair of items once per shared feature. Instead:

1. Use each item's highest-weighted features to find a few seed neighbours. The k-th highest similarity among them
   is the item's pruning threshold (``floor``).
2. Define its *suffix* as the longest run of its most frequent features whose norm is below the threshold. By the
   Cauchy-Schwarz inequality, any neighbour that meets the threshold shares one of its other features, its *prefix*.
3. Join on prefixes only. If a pair's upper bound still meets the threshold, add the dot product over the suffix.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.operators.joins import Lookup, lookup_join
from wordtide.operators.ranking import top_per_group
from wordtide.storage import materialize

# Similarities that are equal when rounded to this many decimal places are treated as ties.
_DECIMALS = 9
# Features are bucketed by item count on a log scale, with this many levels per doubling.
_LEVELS_PER_DOUBLING = 8


class CosineSearch:
    """Top-k cosine similarity search. ``entries`` has one row per ``item`` and ``feature``, with a positive ``value``.

    ``probes`` is the number of features per item used to compute its pruning threshold. It affects only performance.
    """

    def __init__(self, entries: DataFrame, k: int, probes: int = 64):
        entries = materialize(entries)
        norms = entries.groupBy("item").agg(
            F.sqrt(F.sum(F.pow("value", 2))).alias("norm")
        )
        level = F.floor(_LEVELS_PER_DOUBLING * F.log2("count")).alias("level")
        feature_levels = (
            entries.groupBy("feature")
            .count()
            .filter("count > 1")
            .select("feature", level)
        )
        normalized = lookup_join(entries, norms, ["item"]).select(
            "item", "feature", F.expr("value / norm AS weight")
        )
        self._k, self._probes = k, probes
        self._entries = materialize(
            lookup_join(normalized, feature_levels, ["feature"])
        )
        self._index = Lookup(_rename_as_neighbours(self._entries))

    def nearest(self) -> DataFrame:
        """Return each item's top ``k`` matches that share a feature, as ``neighbour``, ``similarity`` and ``rank``."""
        return self._best(self._completed(self.candidates()))

    def candidates(self) -> DataFrame:
        """Return the candidate top-k pairs with their partial dot ``product`` over the levels up to ``cut``."""
        suffix_norms = Lookup(self._profiles())
        prefix_levels = F.filter(
            "tails", lambda suffix: suffix["length"] >= F.col("floor")
        )
        bounds = suffix_norms.table.join(self._floors(), "item", "left").fillna(
            0.0, "floor"
        )
        bounds = Lookup(bounds.withColumn("cut", F.array_max(prefix_levels["level"])))

        prefixes = bounds.join(self._entries, ["item"]).filter(
            F.col("level") <= F.col("cut")
        )
        pairs = bounds.join(
            _compute_dot_products(self._index.join(prefixes, ["feature"])), ["item"]
        )
        item_suffix_norm, neighbour_suffix_norm = (
            F.zeroifnull(
                F.array_max(
                    F.filter(column, lambda suffix: suffix["level"] > F.col("cut"))[
                        "length"
                    ]
                )
            )
            for column in ("tails", "other_tails")
        )
        pairs = suffix_norms.join(
            pairs, ["neighbour"], item="neighbour", tails="other_tails"
        )
        candidate_pairs = pairs.filter(
            F.col("product") + item_suffix_norm * neighbour_suffix_norm
            >= F.col("floor")
        )
        return candidate_pairs.select("item", "neighbour", "product", "cut")

    def _profiles(self) -> DataFrame:
        """Compute each item's suffix norms: per level, the L2 norm (``length``) of its features at or above it."""
        suffix_window = Window.partitionBy("item").orderBy(F.desc("level"))
        return (
            self._entries.groupBy("item", "level")
            .agg(F.sum(F.pow("weight", 2)).alias("mass"))
            .withColumn("length", F.sqrt(F.sum("mass").over(suffix_window)))
            .groupBy("item")
            .agg(F.collect_list(F.struct("level", "length")).alias("tails"))
        )

    def _floors(self) -> DataFrame:
        top_features = top_per_group(
            self._entries, ["item"], [F.desc("weight"), "feature"], self._probes
        )
        top_items = top_per_group(
            self._entries, ["feature"], [F.desc("weight"), "item"], 4 * self._k
        )
        probe_pairs = _compute_dot_products(
            lookup_join(top_features, _rename_as_neighbours(top_items), ["feature"])
        )
        seed_pairs = top_per_group(
            probe_pairs, ["item"], [F.desc("product"), "neighbour"], 2 * self._k
        )
        similarities = self._completed(
            seed_pairs.selectExpr("item", "neighbour", "0D AS product", "0L AS cut")
        )
        threshold = (F.col("similarity") - 2 * 10.0**-_DECIMALS).alias("floor")
        return (
            self._best(similarities)
            .filter(F.col("rank") == self._k)
            .select("item", threshold)
        )

    def _completed(self, pairs: DataFrame) -> DataFrame:
        """Compute each pair's exact similarity by adding the dot product over the levels above its ``cut``."""
        pairs = Lookup(pairs)
        suffixes = pairs.join(self._entries, ["item"]).filter(
            F.col("level") > F.col("cut")
        )
        suffix_products = _compute_dot_products(
            self._index.join(suffixes, ["neighbour", "feature"])
        )
        partial_products = suffix_products.unionByName(pairs.table.drop("cut"))
        return partial_products.groupBy("item", "neighbour").agg(
            F.sum("product").alias("similarity")
        )

    def _best(self, pairs: DataFrame) -> DataFrame:
        return top_per_group(
            pairs,
            ["item"],
            [F.round("similarity", _DECIMALS).desc(), "neighbour"],
            self._k,
        )


def _rename_as_neighbours(entries: DataFrame) -> DataFrame:
    return entries.select(
        F.col("item").alias("neighbour"),
        "feature",
        F.col("weight").alias("other_weight"),
    )


def _compute_dot_products(matches: DataFrame) -> DataFrame:
    dot_product = F.sum(F.col("weight") * F.col("other_weight")).alias("product")
    return (
        matches.filter(F.col("item") != F.col("neighbour"))
        .groupBy("item", "neighbour")
        .agg(dot_product)
    )
