"""Output, duplicates and coverage of polling the feeds every ten minutes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import DAY, epoch_seconds, floor_timestamp
from wordtide.operators.feeds import get_listed_communities, newest_first, select_listed
from wordtide.operators.joins import lookup_join
from wordtide.operators.periods import get_max_timestamp
from wordtide.operators.posts import get_latest_posts, normalize_submissions
from wordtide.operators.ranking import top_per_group


def get_newest_per_poll(
    submissions: DataFrame, communities: DataFrame, n: int = 1
) -> DataFrame:
    """Return the ``n`` newest distinct fetches for each listed community in each poll."""
    fetches = _get_polled_fetches(submissions, communities).select(
        "poll_at", "community", "post_id", "created_utc", "title", "score", "fetched_at"
    )
    # Deduplicate only when n > 1, since duplicates cannot change a top-1 result.
    fetches = fetches.distinct() if n > 1 else fetches
    top_fetches = top_per_group(
        fetches, ["poll_at", "community"], [*newest_first(), F.desc("fetched_at")], n
    )
    return top_fetches.drop("fetched_at", "rank")


def build_entry_feeds(
    submissions: DataFrame, communities: DataFrame, lookback_seconds: int = DAY
) -> DataFrame:
    """Return the posts created within ``lookback_seconds`` before the latest fetch for each community list entry.

    A community listed three times yields each post three times; ``is_repeat`` flags all but its first entry.
    """
    as_of = epoch_seconds(get_max_timestamp(submissions, "fetched_at"))
    created = F.col("created_utc")
    recent_posts = get_latest_posts(submissions).filter(
        (created > as_of - lookback_seconds) & (created <= as_of)
    )
    entries = (
        communities.withColumn("community", F.lower("community"))
        .join(get_listed_communities(communities), "community")
        .select(
            "entry_no",
            "community",
            (F.col("entry_no") != F.col("first_entry_no")).alias("is_repeat"),
        )
    )
    feeds = lookup_join(
        recent_posts.select("post_id", "community", "title", "created_utc"),
        entries,
        ["community"],
    )
    return feeds.select(
        "entry_no", "post_id", "community", "title", "created_utc", "is_repeat"
    )


def compute_poll_coverage(
    submissions: DataFrame,
    communities: DataFrame,
    limits: Sequence[int] = (1, 10, 100, 1000),
) -> DataFrame:
    """Count total ``posts``, ``captured`` posts and ``messages`` sent for each listed community and fetch limit."""
    polled_posts = (
        _get_polled_fetches(submissions, communities)
        .groupBy("poll_at", "community", "post_id")
        .agg(F.max_by("created_utc", "fetched_at").alias("created_utc"))
    )
    ranked_posts = top_per_group(
        polled_posts, ["poll_at", "community"], newest_first(), max(limits)
    )
    # Union with the unranked rows so that posts outside every fetch limit are still counted.
    per_post = (
        ranked_posts.unionByName(polled_posts, allowMissingColumns=True)
        .groupBy("community", "post_id")
        .agg(
            F.array(*(F.count_if(F.col("rank") <= limit) for limit in limits)).alias(
                "sent"
            )
        )
    )
    sent_by_limit = F.map_from_arrays(F.lit(list(limits)), "sent")
    return (
        per_post.select(
            "community", F.explode(sent_by_limit).alias("fetch_limit", "sent")
        )
        .groupBy("community", "fetch_limit")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(F.col("sent") > 0).alias("captured"),
            F.sum("sent").alias("messages"),
        )
    )


def _get_polled_fetches(submissions: DataFrame, communities: DataFrame) -> DataFrame:
    return normalize_submissions(select_listed(submissions, communities)).withColumn(
        "poll_at", floor_timestamp("fetched_at")
    )
