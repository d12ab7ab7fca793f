"""Keyword usage by community."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.feeds import get_listed_communities
from wordtide.operators.joins import lookup_join
from wordtide.operators.keywords import (
    StopWords,
    count_keywords,
    count_keywords_and_posts,
    distinct_words,
)
from wordtide.operators.ranking import by_count, top, top_per_group
from wordtide.operators.similarity import CosineSearch
from wordtide.schema import TEXT_FIELDS
from wordtide.storage import materialize


def top_keywords(posts: DataFrame, stop_words: StopWords, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent keywords per community, with the number of posts containing each."""
    counts = count_keywords_and_posts(posts, stop_words, "community")
    return top_per_group(counts, ["community"], by_count(), k).select(
        "community", "rank", "word", "count", "posts"
    )


def find_distinctive_keywords(
    posts: DataFrame, stop_words: StopWords, k: int = 10
) -> DataFrame:
    """Return each community's top ``k`` keywords by TF-IDF, treating each community as one document."""
    counts = materialize(count_keywords(posts, stop_words, "community"))
    num_communities = counts.select("community").distinct().count()
    doc_frequencies = (
        counts.groupBy("word")
        .agg(F.count("*").alias("users"))
        .filter(F.col("users") < num_communities)
    )
    tf_idf = lookup_join(counts, doc_frequencies, ["word"]).withColumn(
        "weight", F.col("count") * F.ln(num_communities / F.col("users"))
    )
    ranked = top_per_group(
        tf_idf, ["community"], [F.round("weight", 6).desc(), "word"], k
    )
    return ranked.select("community", "rank", "word", "count", "weight")


def find_stop_word_candidates(
    posts: DataFrame, stop_words: StopWords, k: int = 100
) -> DataFrame:
    """Return the ``k`` keywords with the highest entropy across communities, which are the least informative."""
    post_counts = count_keywords(
        posts, stop_words, "community", tokens=distinct_words(*TEXT_FIELDS)
    )
    # Entropy is sum(-p ln p) with p = count / total, rearranged so it can be computed in a single aggregation.
    entropy = F.ln(F.sum("count")) - F.sum(F.col("count") * F.ln("count")) / F.sum(
        "count"
    )
    word_stats = post_counts.groupBy("word").agg(
        F.sum("count").alias("posts"),
        F.count("*").alias("communities"),
        entropy.alias("entropy"),
    )
    return top(
        word_stats.filter(F.col("communities") >= 2),
        [F.round("entropy", 9).desc(), "word"],
        k,
    )


def find_similar_communities(
    posts: DataFrame, stop_words: StopWords, communities: DataFrame, k: int = 5
) -> DataFrame:
    """Return each community's ``k`` nearest neighbours by exact cosine similarity of keyword counts.

    ``neighbour_listed`` indicates whether the neighbour appears in ``communities``.
    """
    counts = count_keywords(posts, stop_words, "community").toDF(
        "item", "feature", "value"
    )
    neighbours = (
        CosineSearch(counts, k).nearest().withColumnRenamed("item", "community")
    )
    listed = get_listed_communities(communities).select(
        F.col("community").alias("neighbour"), "listings"
    )
    return neighbours.join(listed, "neighbour", "left").select(
        "community",
        "rank",
        "neighbour",
        "similarity",
        F.col("listings").isNotNull().alias("neighbour_listed"),
    )
