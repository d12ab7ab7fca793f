"""Select posts from the feeds of the configured communities.

Each entry in the community list has an ``entry_no`` and a ``community``. Names are compared lower-cased and untrimmed.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.joins import lookup_join
from wordtide.operators.ranking import Order, top_per_group


def get_listed_communities(communities: DataFrame) -> DataFrame:
    """Return each distinct lower-cased community with its ``listings`` count and ``first_entry_no``."""
    return communities.groupBy(F.lower("community").alias("community")).agg(
        F.count("*").alias("listings"), F.min("entry_no").alias("first_entry_no")
    )


def select_listed(submissions: DataFrame, communities: DataFrame) -> DataFrame:
    """Filter submissions to the listed communities. Duplicate list entries do not duplicate rows."""
    names = communities.select(F.lower("community").alias("_name")).distinct()
    keyed_submissions = submissions.withColumn("_name", F.lower("community"))
    return lookup_join(keyed_submissions, names, ["_name"], "left_semi").drop("_name")


def find_missing_feeds(submissions: DataFrame, communities: DataFrame) -> DataFrame:
    """Return the rows of ``get_listed_communities`` that have no fetched submissions."""
    fetched = submissions.select(F.lower("community").alias("community")).distinct()
    return get_listed_communities(communities).join(fetched, "community", "left_anti")


def newest_first() -> Order:
    """Return the feed sort order: ``created_utc`` descending with null and NaN last, then ``post_id`` ascending."""
    return [F.nanvl("created_utc", F.lit(None)).desc_nulls_last(), F.asc("post_id")]


def get_newest_per_community(posts: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` newest posts in each community, with their ``rank``."""
    return top_per_group(posts, [F.lower("community")], newest_first(), n)


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union batch or streaming feeds by column name, without deduplicating."""
    return reduce(DataFrame.unionByName, feeds)
