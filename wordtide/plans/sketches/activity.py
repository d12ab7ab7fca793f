"""Approximate score percentiles and distinct post counts per community."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import utc_day
from wordtide.operators.posts import normalize_submissions
from wordtide.plans.sketches.vocabulary import HLL_PRECISION


def estimate_score_percentiles(
    posts: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Estimate score percentiles per community and overall. Overall rows have a null community.

    Each estimate is an observed score with a relative rank error of at most ``1 / accuracy``.
    """
    approx_scores = F.percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], accuracy
    )
    grouped = posts.filter(F.col("score").isNotNull()).rollup("community")
    score_stats = grouped.agg(
        F.count("*").alias("posts"), approx_scores.alias("scores")
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "scores")
    ).alias("percentile", "score")
    return score_stats.select("community", "posts", by_percentile).select(
        "community", "percentile", "posts", "score"
    )


def estimate_weekly_distinct_posts(submissions: DataFrame) -> DataFrame:
    """Return the fetch count and approximate rolling 7-day distinct post count per community and day."""
    rolling_window = (
        Window.partitionBy("community")
        .orderBy(F.unix_date("fetch_day"))
        .rangeBetween(-6, 0)
    )
    return (
        normalize_submissions(submissions)
        .groupBy("community", utc_day("fetched_at").alias("fetch_day"))
        .agg(
            F.count("*").alias("fetches"),
            F.hll_sketch_agg("post_id", HLL_PRECISION).alias("sketch"),
        )
        .withColumn(
            "week_posts",
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(rolling_window)),
        )
        .drop("sketch")
    )
