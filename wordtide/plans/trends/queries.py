"""Query entry points that run the trend jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.keywords import StopWords, count_keywords
from wordtide.plans.trends import charts, daily, phrases, search
from wordtide.plans.trends.backfill import DailyKeywordTable
from wordtide.sources.report import KeywordReport
from wordtide.sources.tables import Tables
from wordtide.storage import scratch_folder


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all keywords in the post history by frequency."""
    return charts.rank_keywords(*_load_history_and_stop_words(spark, data_dir))


def keywords_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a ranked keyword report for the full history and read it back."""
    report = KeywordReport(spark, scratch_folder(spark, "report"))
    report.replace(count_keywords(*_load_history_and_stop_words(spark, data_dir)))
    return report.read()


def trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keyword report for the latest batch and read it back."""
    tables = Tables(spark, data_dir)
    report_folder = scratch_folder(spark, "report")
    charts.write_trend_report(
        spark, tables.path("post_history"), tables.stop_words(), report_folder
    )
    return KeywordReport(spark, report_folder).read()


def empty_input_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest batch's report, rerun with no history, and return the preserved report."""
    tables = Tables(spark, data_dir)
    report_folder = scratch_folder(spark, "report")
    stop_words = tables.stop_words()
    for history_folder in (tables.path("post_history"), f"{report_folder}/no-history"):
        charts.write_trend_report(spark, history_folder, stop_words, report_folder)
    return KeywordReport(spark, report_folder).read()


def deduplicated_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank keywords over deduplicated posts, showing how much repeated polling inflates each count."""
    return charts.rank_deduplicated_keywords(
        *_load_history_and_stop_words(spark, data_dir)
    )


def hot_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 keywords by exponentially decayed count, with a six-hour half-life."""
    return charts.rank_keywords_with_decay(
        *_load_history_and_stop_words(spark, data_dir)
    )


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent keywords per batch."""
    return charts.rank_keywords_per_batch(
        *_load_history_and_stop_words(spark, data_dir), k=3
    )


def rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how keywords enter, leave or move within the top 20 between consecutive batches."""
    return charts.compute_rank_changes(*_load_history_and_stop_words(spark, data_dir))


def rising_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 fastest-growing keywords over the last 24 hours."""
    return charts.rising_keywords(*_load_history_and_stop_words(spark, data_dir))


def keyword_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a keyword's count spikes above its trailing seven-day baseline."""
    return daily.detect_bursts(*_load_history_and_stop_words(spark, data_dir))


def keyword_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each keyword first appeared, when it peaked and how long it was active."""
    return daily.compute_lifecycles(*_load_history_and_stop_words(spark, data_dir))


def keyword_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend for each keyword and forecast its next-day count."""
    return daily.forecast_keyword_counts(*_load_history_and_stop_words(spark, data_dir))


def trend_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily keyword table from the full history and read it back."""
    table = DailyKeywordTable(spark, f"{scratch_folder(spark, 'trends')}/daily")
    table.backfill(*_load_history_and_stop_words(spark, data_dir))
    return table.read()


def trending_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 bigrams and top 20 trigrams per day by frequency."""
    return phrases.rank_daily_phrases(*_load_history_and_stop_words(spark, data_dir))


def keyword_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index from keywords to posts and read it back."""
    tables = Tables(spark, data_dir)
    index = search.KeywordIndex(spark, f"{scratch_folder(spark, 'trends')}/index")
    index.build(tables.posts(), tables.stop_words())
    return index.read()


def trend_example_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most relevant posts for each of the ten most frequent keywords."""
    tables = Tables(spark, data_dir)
    return search.find_example_posts(tables.posts(), tables.stop_words())


def _load_history_and_stop_words(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, StopWords]:
    tables = Tables(spark, data_dir)
    return tables.read("post_history", spread=True), tables.stop_words()
