"""Engagement metrics based on votes, comments and awards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import HOUR, creation_day, add_seconds, seconds_between
from wordtide.functions.common import sum_or_zero
from wordtide.operators.keywords import StopWords, distinct_words, explode_keywords
from wordtide.operators.ordered import as_of_join, order_statistics
from wordtide.operators.posts import normalize_submissions
from wordtide.operators.ranking import top_per_group
from wordtide.schema import TEXT_FIELDS
from wordtide.storage import materialize

# Indexed by grouping ID: a set bit means the column is rolled up, and community is the high bit.
_ROLLUP_LEVELS = ["community_day", "community", "day", "total"]


def rollup(posts: DataFrame) -> DataFrame:
    """Aggregate engagement by community and creation day, with subtotals for each and a grand total."""
    ratio = F.col("upvote_ratio")
    measures = {
        "posts": F.count("*"),
        "video_posts": F.count_if("is_video"),
        "score_sum": sum_or_zero("score"),
        "comment_sum": sum_or_zero("num_comments"),
        "award_sum": sum_or_zero("award_count"),
        "mean_ratio": F.avg(F.when(ratio.between(0, 1), ratio)),
    }
    level = F.get(F.lit(_ROLLUP_LEVELS), F.grouping_id().cast("int"))
    return (
        posts.withColumn("created_day", creation_day(F.col("created_utc")))
        .cube("community", "created_day")
        .agg(
            level.alias("level"),
            *(measure.alias(name) for name, measure in measures.items())
        )
        .select("level", "community", "created_day", *measures)
    )


def find_fastest_rising_posts(
    submissions: DataFrame, k: int = 10, min_seconds: int = 300
) -> DataFrame:
    """Return each community's top ``k`` posts by peak score gain per hour.

    Each fetch is compared with the post's latest fetch at least ``min_seconds`` earlier, since over shorter
    intervals a single vote would inflate the rate.
    """
    scores = (
        normalize_submissions(submissions)
        .select("post_id", "fetched_at", "score", "community")
        .dropna()
        .distinct()
    )
    fetch_pairs = as_of_join(
        scores,
        scores,
        ["post_id"],
        at=add_seconds("fetched_at", -min_seconds),
        fact_time="fetched_at",
    )
    gain = F.col("score").cast("double") - F.col("match.score")
    seconds = seconds_between("match.fetched_at", "fetched_at")
    velocities = fetch_pairs.filter(F.col("match").isNotNull()).select(
        "community",
        "post_id",
        F.col("fetched_at").alias("peak_at"),
        (gain * HOUR / seconds).alias("points_per_hour"),
    )
    velocity_desc = F.round("points_per_hour", 6).desc()
    peaks = top_per_group(velocities, ["post_id"], [velocity_desc, "peak_at"], 1)
    ranked = top_per_group(peaks, ["community"], [velocity_desc, "post_id"], k)
    return ranked.select("community", "rank", "post_id", "peak_at", "points_per_hour")


def compute_keyword_engagement(
    posts: DataFrame, stop_words: StopWords, min_posts: int = 5
) -> DataFrame:
    """Aggregate scores and comments per keyword, excluding posts with a null score. The median is exact."""
    mentions = explode_keywords(
        posts.filter(F.col("score").isNotNull()),
        stop_words,
        "score",
        "num_comments",
        "is_video",
        tokens=distinct_words(*TEXT_FIELDS),
    )
    score_histogram = materialize(
        mentions.groupBy("word", "score").agg(
            F.count("*").alias("count"),
            F.sum("num_comments").alias("comments"),
            F.count("num_comments").alias("commented"),
            F.count_if("is_video").alias("videos"),
        )
    )
    totals = score_histogram.groupBy("word").agg(
        F.sum("count").alias("posts"),
        F.sum(F.col("score") * F.col("count")).alias("score_sum"),
        F.try_divide(F.sum("comments"), F.sum("commented")).alias("mean_comments"),
        F.sum("videos").alias("video_posts"),
    )
    median_bounds = order_statistics(
        score_histogram,
        ["word"],
        "score",
        {"lower": lambda n: F.ceil(n / 2), "upper": lambda n: F.floor(n / 2) + 1},
    )
    median = F.col("lower") / 2 + F.col("upper") / 2
    return (
        totals.filter(F.col("posts") >= min_posts)
        .join(median_bounds, "word")
        .select(
            "word",
            "posts",
            "score_sum",
            median.alias("median_score"),
            "mean_comments",
            "video_posts",
        )
    )
