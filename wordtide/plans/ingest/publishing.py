"""Publisher that sends the newest posts of the listed communities as JSON messages."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wordtide.operators.feeds import (
    find_missing_feeds,
    get_newest_per_community,
    select_listed,
)
from wordtide.operators.joins import lookup_join
from wordtide.operators.messages import encode_posts
from wordtide.operators.posts import get_latest_posts, project_posts
from wordtide.sources.history import ParquetTable
from wordtide.sources.transport import Transport

POSTS_PER_COMMUNITY = 1000

log = logging.getLogger(__name__)


def get_newest_posts(
    submissions: DataFrame, communities: DataFrame, posts_per_community: int
) -> DataFrame:
    """Return the latest fetch of the newest posts in each listed community.

    The result is small at any input size, so ranking uses four narrow columns and only the selected text is shuffled.
    """
    candidates = get_latest_posts(
        submissions.select("post_id", "fetched_at", "community", "created_utc")
    )
    join_keys = ["post_id", "fetched_at"]
    top_posts = get_newest_per_community(
        select_listed(candidates, communities), posts_per_community
    ).select(join_keys)
    return get_latest_posts(lookup_join(submissions, top_posts, join_keys, "left_semi"))


def publish_newest(
    submissions: DataFrame,
    communities: DataFrame,
    transport: Transport,
    delivery_id: str,
    skipped: ParquetTable,
    posts_per_community: int = POSTS_PER_COMMUNITY,
) -> None:
    """Publish the newest posts of each listed community, and append those without posts to ``skipped``."""
    missing_feeds = find_missing_feeds(submissions, communities).withColumn(
        "delivery", F.lit(delivery_id)
    )
    observation = Observation()
    skipped.append(missing_feeds.observe(observation, F.count("*").alias("count")))
    if count := observation.get["count"]:
        log.warning(
            "Skipped %d listed communities that have no posts; they are named in %s",
            count,
            skipped.folder,
        )
    posts = get_newest_posts(submissions, communities, posts_per_community)
    transport.publish(encode_posts(project_posts(posts)), delivery_id)
