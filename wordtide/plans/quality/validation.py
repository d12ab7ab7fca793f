"""Row-level validation of the post history, with invalid rows quarantined."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import POLL_INTERVAL, epoch_seconds, utc_day
from wordtide.functions.text import or_empty

_COUNT_FIELDS = (
    "num_comments",
    "award_count",
    "number_of_upvotes",
    "number_of_downvotes",
)


def rules() -> dict[str, Column]:
    """Return each rule's violation condition. NaN compares greater than any number, so upper bounds catch it."""
    created_utc = F.col("created_utc")
    return {
        "bad_title": F.trim(or_empty("title")) == "",
        "bad_time": created_utc.isNull()
        | (created_utc <= 0)
        | (created_utc > epoch_seconds("batch_at") + POLL_INTERVAL),
        "bad_ratio": ~F.col("upvote_ratio").between(0, 1),
        "bad_count": F.least(*_COUNT_FIELDS) < 0,
    }


def validate(history: DataFrame, folder: str) -> DataFrame:
    """Write each row to ``verdict=clean`` or ``verdict=quarantine`` in a new ``folder``; return both, read back.

    One write makes both tables, so every row lands in exactly one. Quarantined rows list their ``broken_rules``.
    """
    violations = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules().items()))
    )
    validated = history.withColumn("broken_rules", violations).withColumn(
        "verdict", F.when(F.size("broken_rules") == 0, "clean").otherwise("quarantine")
    )
    validated.write.parquet(folder, partitionBy="verdict")
    return history.sparkSession.read.schema(validated.schema).parquet(folder)


def count_violations_per_day(validated: DataFrame) -> DataFrame:
    """Count total rows, violations of each rule and quarantined rows per day."""
    return validated.groupBy(utc_day("batch_at").alias("batch_day")).agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(F.array_contains("broken_rules", name)).alias(name)
            for name in rules()
        ),
        F.count_if(F.col("verdict") == "quarantine").alias("quarantined"),
    )
