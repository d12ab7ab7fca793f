"""Query entry points that run the co-occurrence analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.plans.cooccurrence.titles import TitleKeywords
from wordtide.sources.tables import Tables


def keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyword pairs that co-occur in at least three titles, with their lift."""
    return _load_title_keywords(spark, data_dir).pairs()


def frequent_keyword_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of up to three title keywords."""
    return _load_title_keywords(spark, data_dir).frequent_sets()


def keyword_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score keywords by centrality in the co-occurrence graph rather than by raw count."""
    return _load_title_keywords(spark, data_dir).centrality()


def keyword_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster keywords that strongly co-occur."""
    return _load_title_keywords(spark, data_dir).clusters()


def keyword_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reachable keyword's hop count from the nearest of the three most frequent title keywords."""
    return _load_title_keywords(spark, data_dir).neighbourhoods()


def _load_title_keywords(spark: SparkSession, data_dir: str) -> TitleKeywords:
    tables = Tables(spark, data_dir)
    return TitleKeywords(tables.posts(), tables.stop_words())
