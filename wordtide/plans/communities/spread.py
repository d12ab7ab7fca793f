"""Propagation of titles and keywords across communities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import DAY, add_seconds, seconds_between
from wordtide.functions.text import title_key
from wordtide.operators.joins import lookup_join
from wordtide.operators.keywords import StopWords, explode_keywords
from wordtide.operators.posts import get_first_seen_posts, normalize_submissions
from wordtide.storage import materialize

_MIN_SPREAD_COMMUNITIES = 5


def crossposted_titles(submissions: DataFrame) -> DataFrame:
    """Return titles that appear in two or more communities, each with its earliest fetched post."""
    first_post = F.min("first")
    return (
        _aggregate_titles_by_community(submissions)
        .groupBy("title_key")
        .agg(
            F.sum("posts").alias("posts"),
            F.count("*").alias("communities"),
            first_post["post_id"].alias("first_post_id"),
            first_post["community"].alias("first_community"),
            first_post["fetched_at"].alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
        .filter(F.col("communities") >= 2)
    )


def compute_crosspost_flows(submissions: DataFrame) -> DataFrame:
    """Count the titles first seen in each ``origin`` that reached each other ``community``, with the mean delay."""
    community_titles = materialize(_aggregate_titles_by_community(submissions))
    origins = (
        community_titles.groupBy("title_key")
        .agg(F.min("first").alias("start"), F.count("*").alias("communities"))
        .filter(F.col("communities") >= 2)
    )
    delay = seconds_between("start.fetched_at", "first.fetched_at")
    return (
        lookup_join(community_titles, origins, ["title_key"])
        .filter(F.col("community") != F.col("start.community"))
        .groupBy(F.col("start.community").alias("origin"), "community")
        .agg(
            F.count("*").alias("titles"),
            F.sum("posts").alias("posts"),
            F.avg(delay).alias("mean_delay_seconds"),
        )
    )


def compute_keyword_spread(submissions: DataFrame, stop_words: StopWords) -> DataFrame:
    """Compute the origin and speed of spread of each keyword seen in at least five communities.

    All fetches are included, so a word still counts if it was later edited out of a post.
    """
    first_seen = (
        explode_keywords(
            normalize_submissions(submissions), stop_words, "community", "fetched_at"
        )
        .groupBy("word", "community")
        .agg(F.min("fetched_at").alias("reached_at"))
    )
    # Each window partition has one row per community, which limits skew from frequent words.
    window = Window.partitionBy("word").orderBy("reached_at", "community")
    return (
        first_seen.withColumns(
            {
                "place": F.row_number().over(window),
                "start": F.first("reached_at").over(window),
            }
        )
        .groupBy("word")
        .agg(
            F.min_by("community", "place").alias("origin_community"),
            F.min("reached_at").alias("first_seen_at"),
            F.max(
                F.when(F.col("place") == _MIN_SPREAD_COMMUNITIES, F.col("reached_at"))
            ).alias("fifth_seen_at"),
            F.count("*").alias("communities"),
            F.count_if(F.col("reached_at") <= add_seconds("start", DAY)).alias(
                "first_day_communities"
            ),
        )
        .filter(F.col("communities") >= _MIN_SPREAD_COMMUNITIES)
    )


def _aggregate_titles_by_community(submissions: DataFrame) -> DataFrame:
    posts = (
        get_first_seen_posts(submissions)
        .withColumn("title_key", title_key("title"))
        .dropna(subset="title_key")
    )
    return posts.groupBy("title_key", "community").agg(
        F.count("*").alias("posts"),
        F.min(F.struct("fetched_at", "post_id", "community")).alias("first"),
        F.max("fetched_at").alias("last_seen_at"),
    )
