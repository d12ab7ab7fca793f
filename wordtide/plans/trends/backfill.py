"""Backfill for the daily keyword counts table, which must be rebuilt when the stop lists change."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from wordtide.functions.clock import utc_day, utc_midnight
from wordtide.operators.joins import Lookup
from wordtide.operators.keywords import StopWords, count_keywords_and_posts
from wordtide.schema import build_schema
from wordtide.sources.history import ParquetTable
from wordtide.storage import exists, materialize

DAILY_KEYWORD_SCHEMA = build_schema(
    batch_day=DateType(),
    word=StringType(),
    count=LongType(),
    row_count=LongType(),
    share=DoubleType(),
)


class DailyKeywordTable:
    """A date-partitioned table of each keyword's count, matching row count and share of daily occurrences."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = ParquetTable(spark, folder, ["batch_day"])

    def backfill(
        self,
        history: DataFrame,
        stop_words: StopWords,
        start_date: date | None = None,
        end_date: date | None = None,
    ) -> None:
        """Recompute and overwrite only the partitions for days in ``history`` within the inclusive date range."""
        if start_date:
            history = history.filter(F.col("batch_at") >= utc_midnight(start_date))
        if end_date:
            history = history.filter(
                F.col("batch_at") < utc_midnight(end_date + timedelta(days=1))
            )
        batch_day = utc_day("batch_at").alias("batch_day")
        table_exists = exists(self.table.spark, self.table.folder)

        counts = materialize(count_keywords_and_posts(history, stop_words, batch_day))
        daily_totals = Lookup(
            counts.groupBy("batch_day").agg(F.sum("count").alias("total"))
        )
        share = F.col("count") / F.col("total")
        daily_keywords = daily_totals.join(counts, ["batch_day"]).select(
            "batch_day",
            "word",
            "count",
            F.col("posts").alias("row_count"),
            share.alias("share"),
        )
        self.table.replace_partitions(daily_keywords)

        if table_exists:
            # A day that now contains only stop words produces no rows, so clear its stale partition explicitly.
            empty_days = (
                history.select(batch_day)
                .distinct()
                .join(daily_totals.table, "batch_day", "left_anti")
            )
            for (day,) in empty_days.collect():
                empty_df = daily_keywords.drop("batch_day").limit(0)
                empty_df.write.mode("overwrite").parquet(
                    f"{self.table.folder}/batch_day={day}"
                )

    def read(self) -> DataFrame:
        return self.table.read(DAILY_KEYWORD_SCHEMA)
