"""Approximate distinct keyword counts from persisted daily HyperLogLog sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType

from wordtide.functions.clock import utc_day
from wordtide.operators.keywords import StopWords, explode_keywords
from wordtide.schema import build_schema
from wordtide.sources.history import ParquetTable

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_PRECISION = 14

_SUMMARY_SCHEMA = build_schema(
    occurrences=LongType(), sketch=BinaryType(), batch_day=DateType()
)


class VocabularySummaries:
    """Daily HyperLogLog keyword sketches that can be merged over any date range without rescanning posts."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = ParquetTable(spark, folder, ["batch_day"])

    def summarize(self, history: DataFrame, stop_words: StopWords) -> None:
        """Overwrite the summary partition for each day in ``history``, which should contain only complete days."""
        self.table.replace_partitions(
            explode_keywords(
                history, stop_words, utc_day("batch_at").alias("batch_day")
            )
            .groupBy("batch_day")
            .agg(
                F.count("*").alias("occurrences"),
                F.hll_sketch_agg("word", HLL_PRECISION).alias("sketch"),
            )
        )

    def growth(self) -> DataFrame:
        """Return exact ``occurrences`` per day, with approximate daily and cumulative distinct keyword counts."""
        # The unpartitioned window stays small: one sketch per calendar day.
        cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("batch_day"))
        return self.table.read(_SUMMARY_SCHEMA).select(
            "batch_day",
            "occurrences",
            F.hll_sketch_estimate("sketch").alias("day_words"),
            F.hll_sketch_estimate(cumulative_sketch).alias("words_so_far"),
        )

    def distinct_keywords(self, start_date: date, end_date: date) -> int:
        """Estimate the number of distinct keywords from ``start_date`` to ``end_date``, inclusive."""
        summaries = self.table.read(_SUMMARY_SCHEMA).filter(
            F.col("batch_day").between(str(start_date), str(end_date))
        )
        return summaries.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[
            0
        ]
