"""Approximate keyword frequencies with memory usage independent of vocabulary size."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.joins import lookup_join
from wordtide.operators.keywords import StopWords, explode_keywords
from wordtide.sources.versioned import VersionedTable

# Spark's frequent-items sketch overcounts by less than 3 / (items tracked) of the total.
_SKETCH_CAPACITY_FACTOR = 30

# Merge sketches in two stages so that no single task receives a sketch from every input split.
_NUM_MERGE_TASKS = 512


def find_heavy_hitters(
    posts: DataFrame, stop_words: StopWords, min_share: float = 0.001
) -> DataFrame:
    """Find all keywords with at least ``min_share`` of all occurrences in one pass, using a frequent-items sketch.

    ``estimate`` never undercounts, and overcounts by at most 10% of ``min_share * total``. Only sketches are
    shuffled, not individual words.
    """
    max_results = ceil(1 / (0.9 * min_share))
    capacity = ceil(_SKETCH_CAPACITY_FACTOR / min_share)
    partial_sketches = (
        explode_keywords(
            posts,
            stop_words,
            (F.spark_partition_id() % _NUM_MERGE_TASKS).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {capacity})").alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant because Spark cannot combine an empty set of sketches.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {max_results})"
        ).alias("leaders"),
        F.sum("total").alias("total"),
    )
    candidates = merged.select(F.inline("leaders").alias("word", "estimate"), "total")
    return candidates.filter(F.col("estimate") / F.col("total") >= min_share)


class KeywordCountSketch:
    """A count-min sketch persisted as a table of at most ``depth * width`` counters and updated incrementally.

    Estimates never undercount. With probability ``1 - e ** -depth`` (99.3% by default), an estimate overcounts
    by at most ``e / width`` (0.002% by default) of all occurrences added. Readers must use the same ``depth``
    and ``width`` as the writer.
    """

    def __init__(
        self, spark: SparkSession, folder: str, depth: int = 5, width: int = 1 << 17
    ):
        self.counters = VersionedTable(
            spark, folder, "cell bigint, count bigint", key=["cell"]
        )
        self.depth, self.width = depth, width

    def add(self, word_counts: DataFrame) -> None:
        """Increment each ``word`` by its ``count``. Only counters are shuffled, so input need not be pre-aggregated."""
        increments = word_counts.select(
            F.explode(self._cells("word")).alias("cell"), "count"
        )
        merged = (
            increments.unionByName(self.counters.read())
            .groupBy("cell")
            .agg(F.sum("count").alias("count"))
        )
        self.counters.replace_all(merged)

    def estimate(self, words: DataFrame, output_col: str = "estimate") -> DataFrame:
        """Add each word's estimated count, the minimum of its counters, as a column. Input rows must be distinct."""
        counters = self.counters.read().withColumnRenamed("count", "_counter")
        joined = lookup_join(
            words.withColumn("cell", F.explode(self._cells("word"))),
            counters,
            ["cell"],
            "left",
        )
        return joined.groupBy(words.columns).agg(
            F.min(F.zeroifnull("_counter")).alias(output_col)
        )

    def _cells(self, column: str) -> Column:
        """Hash the word in ``column`` to an array of counter indices, one per sketch row."""
        return F.array(
            *(
                row * self.width
                + F.pmod(F.xxhash64(F.lit(row), column), F.lit(self.width))
                for row in range(self.depth)
            )
        )
