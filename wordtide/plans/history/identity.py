"""Post deduplication and batch overlap. The history has no post ID, so title and creation time are the natural key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.common import sum_or_zero
from wordtide.operators.ranking import with_previous_row
from wordtide.schema import POST_KEY_FIELDS


def deduplicate_posts(history: DataFrame) -> DataFrame:
    """Return one row per post with its occurrence counts, batch range and maximum metrics in its latest batch."""
    per_batch = history.groupBy(*POST_KEY_FIELDS, "batch_at").agg(
        F.count("*").alias("copies"),
        F.max("score").alias("score"),
        F.max("num_comments").alias("num_comments"),
    )
    return per_batch.groupBy(*POST_KEY_FIELDS).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("batches"),
        F.min("batch_at").alias("first_batch_at"),
        F.max("batch_at").alias("last_batch_at"),
        F.max_by("score", "batch_at").alias("score"),
        F.max_by("num_comments", "batch_at").alias("num_comments"),
    )


def compute_batch_overlap(history: DataFrame) -> DataFrame:
    """Count the posts in each batch that are new, carried over from the previous batch, or returning after a gap."""
    # Aggregating first limits each post's window to one row per batch, regardless of duplicates.
    last_seen = F.lag("batch_at").over(
        Window.partitionBy(*POST_KEY_FIELDS).orderBy("batch_at")
    )
    by_last_seen = (
        history.groupBy(*POST_KEY_FIELDS, "batch_at")
        .count()
        .withColumn("last_seen", last_seen)
        .groupBy("batch_at", "last_seen")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("posts"))
    )
    per_batch = by_last_seen.groupBy("batch_at").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("posts").alias("posts"),
        sum_or_zero(F.when(F.col("last_seen").isNull(), F.col("posts"))).alias(
            "new_posts"
        ),
        F.max("last_seen").alias("nearest_source"),
        F.max_by("posts", "last_seen").alias("from_nearest_source"),
    )
    overlap = F.when(
        F.col("nearest_source") == F.col("previous.batch_at"),
        F.col("from_nearest_source"),
    ).otherwise(0)
    return with_previous_row(per_batch, "batch_at").select(
        "batch_at",
        "row_count",
        "posts",
        "new_posts",
        overlap.alias("carried_posts"),
        (F.col("posts") - F.col("new_posts") - overlap).alias("returning_posts"),
    )
