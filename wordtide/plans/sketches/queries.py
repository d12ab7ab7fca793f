"""Query entry points that run the approximate aggregations on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.keywords import count_keywords, explode_keywords
from wordtide.operators.periods import get_max_timestamp
from wordtide.plans.sketches import activity, frequencies
from wordtide.plans.sketches.vocabulary import VocabularySummaries
from wordtide.sources.tables import Tables
from wordtide.storage import scratch_folder


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct keyword counts from persisted daily sketches."""
    reader = Tables(spark, data_dir)
    summaries = VocabularySummaries(spark, scratch_folder(spark, "vocabulary"))
    summaries.summarize(reader.read("post_history", spread=True), reader.stop_words())
    return summaries.growth()


def approx_heavy_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords estimated to account for at least 0.1% of all keyword occurrences in the history."""
    reader = Tables(spark, data_dir)
    return frequencies.find_heavy_hitters(
        reader.read("post_history", spread=True), reader.stop_words()
    )


def approx_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest batch's keyword counts with count-min estimates of their totals in earlier batches."""
    reader = Tables(spark, data_dir)
    history = reader.read("post_history", spread=True)
    stop_words = reader.stop_words()
    is_latest = F.col("batch_at") == get_max_timestamp(
        reader.read("post_history"), "batch_at"
    )
    sketch = frequencies.KeywordCountSketch(spark, scratch_folder(spark, "counts"))
    sketch.add(
        explode_keywords(
            history.filter(~is_latest), stop_words, F.lit(1).alias("count")
        )
    )
    return sketch.estimate(
        count_keywords(history.filter(is_latest), stop_words), "earlier_estimate"
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score percentiles per community and overall, as a baseline for identifying high-scoring posts."""
    return activity.estimate_score_percentiles(Tables(spark, data_dir).posts())


def approx_rolling_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct posts fetched per community over a rolling 7-day window."""
    return activity.estimate_weekly_distinct_posts(
        Tables(spark, data_dir).read("submissions")
    )
