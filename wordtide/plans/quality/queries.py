"""Query entry points that run the data quality checks on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.plans.quality import files, timing, validation
from wordtide.sources.history import ParquetTable
from wordtide.sources.tables import Tables
from wordtide.storage import scratch_folder


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw CSV file's header and per-record field counts before loading."""
    return files.detect_header_drift(
        Tables(spark, data_dir).read("raw_records", spread=True)
    )


def zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file in the curated zone as unlisted, empty, unfinished or ok."""
    reader = Tables(spark, data_dir)
    return files.audit_zone(reader.read("zone_files"), reader.read("post_history"))


def post_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history into clean and quarantine partitions, then count rule violations per day."""
    history = Tables(spark, data_dir).read("post_history")
    validated = validation.validate(
        history, f"{scratch_folder(spark, 'validation')}/posts"
    )
    return validation.count_violations_per_day(validated)


def schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the ten-minute ingestion schedule and the size of each catch-up batch."""
    return timing.find_schedule_gaps(Tables(spark, data_dir).read("post_messages"))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from post creation to first fetch for each community."""
    return timing.ingest_lag(Tables(spark, data_dir).read("submissions"))
