"""Query entry points that run the community analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.plans.communities import engagement, spread, vocabulary
from wordtide.sources.tables import Tables


def engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts, votes, comments and awards by community and creation day, with subtotals."""
    return engagement.rollup(Tables(spark, data_dir).posts())


def score_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-rising posts in each community."""
    return engagement.find_fastest_rising_posts(
        Tables(spark, data_dir).read("submissions")
    )


def keyword_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score and comment statistics for each keyword."""
    tables = Tables(spark, data_dir)
    return engagement.compute_keyword_engagement(tables.posts(), tables.stop_words())


def community_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent keywords in each community."""
    tables = Tables(spark, data_dir)
    return vocabulary.top_keywords(tables.posts(), tables.stop_words())


def distinctive_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's top ten keywords by TF-IDF."""
    tables = Tables(spark, data_dir)
    return vocabulary.find_distinctive_keywords(tables.posts(), tables.stop_words())


def stopword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 words that may be missing from the stop word lists."""
    tables = Tables(spark, data_dir)
    return vocabulary.find_stop_word_candidates(tables.posts(), tables.stop_words())


def community_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's five nearest neighbours by vocabulary, flagging those that are already polled."""
    tables = Tables(spark, data_dir)
    return vocabulary.find_similar_communities(
        tables.posts(), tables.stop_words(), tables.read("communities")
    )


def crossposted_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles posted in multiple communities, which inflate keyword counts."""
    return spread.crossposted_titles(Tables(spark, data_dir).read("submissions"))


def crosspost_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crosspost flows between communities, to identify which ones to poll for early signals."""
    return spread.compute_crosspost_flows(Tables(spark, data_dir).read("submissions"))


def keyword_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each widespread keyword was first seen and when it reached five communities."""
    tables = Tables(spark, data_dir)
    return spread.compute_keyword_spread(
        tables.read("submissions", spread=True), tables.stop_words()
    )
