"""Ingest jobs exposed as queries over a directory of input tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import batch_label
from wordtide.operators import feeds, posts
from wordtide.operators.messages import encode_posts, decode_valid_posts
from wordtide.operators.periods import split_last_day
from wordtide.plans.ingest import conversion, polls
from wordtide.plans.ingest.crawler import Crawler, RawZone
from wordtide.plans.ingest.publishing import publish_newest
from wordtide.schema import POST_SCHEMA, POST_FIELDS
from wordtide.sources.history import ParquetTable
from wordtide.sources.raw_files import read_csv_files, write_records
from wordtide.sources.snapshot import Snapshot, csv_writer, read_csv
from wordtide.sources.tables import Tables
from wordtide.sources.transport import FolderTransport
from wordtide.storage import scratch_folder, get_shared_folder


def feed_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submissions that belong to a listed community."""
    tables = Tables(spark, data_dir)
    return feeds.select_listed(tables.read("submissions"), tables.read("communities"))


def feeds_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed communities that have no fetched submissions."""
    tables = Tables(spark, data_dir)
    return feeds.find_missing_feeds(
        tables.read("submissions"), tables.read("communities")
    )


def feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last day of posts for each community list entry, keeping duplicates from repeated entries."""
    tables = Tables(spark, data_dir)
    return polls.build_entry_feeds(
        tables.read("submissions"), tables.read("communities")
    )


def newest_per_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newest post in each community."""
    newest_posts = feeds.get_newest_per_community(Tables(spark, data_dir).posts(), 1)
    return newest_posts.select("community", "post_id", "created_utc", "title")


def newest_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts each ten-minute poll publishes with a limit of one post per community."""
    tables = Tables(spark, data_dir)
    return polls.get_newest_per_poll(
        tables.read("submissions"), tables.read("communities")
    )


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts that would be captured and the messages that would be sent at each fetch limit."""
    tables = Tables(spark, data_dir)
    return polls.compute_poll_coverage(
        tables.read("submissions"), tables.read("communities")
    )


def post_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every submission to the ten post fields."""
    return posts.project_posts(Tables(spark, data_dir).read("submissions"))


def json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every submission as a JSON message and decode it again."""
    fetched_posts = posts.project_posts(
        Tables(spark, data_dir).read("submissions", spread=True)
    )
    return decode_valid_posts(encode_posts(fetched_posts), allow_non_finite=True)


def publish_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the newest 1,000 posts of each listed community as messages and read them back."""
    tables = Tables(spark, data_dir)
    topic = FolderTransport(scratch_folder(spark, "topic"))
    skipped_table = ParquetTable(spark, scratch_folder(spark, "skipped"))
    publish_newest(
        tables.read("submissions"),
        tables.read("communities"),
        topic,
        "newest",
        skipped_table,
    )
    return decode_valid_posts(topic.read(spark), allow_non_finite=True).select(
        *POST_FIELDS
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform valid messages to the post schema, dropping extra keys and filling missing text with empty strings."""
    return posts.conform_to_schema(
        decode_valid_posts(Tables(spark, data_dir).read("post_messages", spread=True))
    )


def batch_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and row count of each stored batch."""
    batch_counts = (
        Tables(spark, data_dir)
        .read("post_history")
        .groupBy("batch_at")
        .agg(F.count("*").alias("row_count"))
    )
    return batch_counts.select(
        "batch_at", batch_label("batch_at").alias("batch_label"), "row_count"
    )


def csv_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize all submissions, write them as CSV and read them back."""
    fetched_posts = posts.project_posts(
        Tables(spark, data_dir).read("submissions", spread=True)
    )
    folder = f"{scratch_folder(spark, 'raw')}/posts"
    csv_writer(posts.sanitize_posts(fetched_posts)).save(folder)
    return read_csv(spark, folder, multi_line=False)


def csv_quoting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unsanitized text of every post as quoted CSV and read it back."""
    post_texts = (
        Tables(spark, data_dir).posts().select("post_id", "title", "text_content")
    )
    folder = f"{scratch_folder(spark, 'raw')}/posts"
    csv_writer(post_texts).save(folder)
    return read_csv(spark, folder, post_texts.schema)


def snapshot_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of earlier fetches, overwrite it with the last day's fetches and read it back."""
    snapshot = Snapshot(spark, scratch_folder(spark, "raw"))
    earlier, last_day = split_last_day(
        Tables(spark, data_dir).read("submissions", spread=True), "fetched_at"
    )
    snapshot.replace(posts.project_posts(earlier), "earlier")
    snapshot.replace(posts.project_posts(last_day), "last-day")
    return snapshot.read()


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the raw zone recursively and return the post fields as strings, matched by header name."""
    raw_folder = f"{scratch_folder(spark, 'zones')}/raw"
    write_records(Tables(spark, data_dir).read("raw_records"), raw_folder)
    return read_csv_files(spark, raw_folder).columns(POST_FIELDS)


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw zone files to typed posts, append them to an empty history table and read it back."""
    root = scratch_folder(spark, "zones")
    history = ParquetTable(spark, f"{root}/history")
    rejects = ParquetTable(spark, f"{root}/rejects")
    conversion.restore_raw_zone(
        Tables(spark, data_dir).read("raw_records"), f"{root}/raw", rejects
    )
    conversion.convert_raw_zone(f"{root}/raw", history, rejects, datetime.now(UTC))
    return history.read(POST_SCHEMA)


def schema_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the raw zone's schema, register the ``raw_zone`` table and return its columns and types."""
    records = Tables(spark, data_dir).read("raw_records", spread=True)
    return _create_crawler(spark, "raw_zone").crawl(RawZone.of_records(records))


def schema_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema changes between daily crawls and apply them to the ``raw_zone_daily`` table."""
    tables = Tables(spark, data_dir)
    records = tables.read("raw_records", spread=True)
    file_listing = tables.read("zone_files")
    return _create_crawler(spark, "raw_zone_daily").crawl_daily(
        RawZone.of_records(records), file_listing
    )


def _create_crawler(spark: SparkSession, table_name: str) -> Crawler:
    """Create a crawler, using the warehouse if the catalog is persistent so the data lasts as long as the table."""
    is_persistent_catalog = (
        spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
    )
    root = (
        spark.conf.get("spark.sql.warehouse.dir")
        if is_persistent_catalog
        else get_shared_folder(spark)
    )
    return Crawler(spark, table_name, f"{root}/{table_name}-crawl")
