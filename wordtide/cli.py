"""The command line: ``python -m wordtide <job> ...``, or ``spark-submit wordtide/__main__.py <job> ...``."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from inspect import getdoc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import format_run_label
from wordtide.operators.feeds import union_feeds
from wordtide.operators.keywords import StopWords
from wordtide.plans.history import compaction, withdrawals
from wordtide.plans.ingest import conversion
from wordtide.plans.ingest.crawler import Crawler, RawZone
from wordtide.plans.ingest.publishing import POSTS_PER_COMMUNITY, publish_newest
from wordtide.plans.trends.backfill import DailyKeywordTable
from wordtide.plans.trends.charts import write_trend_report
from wordtide.registry import discover_queries
from wordtide.schema import SUBMISSION_SCHEMA
from wordtide.session import build_session
from wordtide.sources.history import ParquetTable
from wordtide.sources.tables import Tables
from wordtide.sources.transport import FolderTransport, KafkaTransport, Transport
from wordtide.streaming.consumer import Intake, PostLanding, TrendRefresh
from wordtide.streaming.flow import run_pipeline

# Credentials come from the environment, which keeps them out of process listings and shell history.
USERNAME_ENV_VAR = "WORDTIDE_KAFKA_USERNAME"
PASSWORD_ENV_VAR = "WORDTIDE_KAFKA_PASSWORD"

EXIT_NO_INPUT = 3

log = logging.getLogger(__name__)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the newest posts of every listed community as JSON messages."""
    skipped = ParquetTable(spark, args.skipped)
    publish_newest(
        *_load_feeds(spark, args),
        _build_transport(args),
        format_run_label(args.run_at),
        skipped,
        args.per_community,
    )


def land(spark: SparkSession, args: Namespace) -> None:
    """Drain the waiting messages and replace the raw CSV snapshot."""
    job = PostLanding(
        spark,
        args.folder,
        args.run_at,
        _build_intake(args),
        args.keep_history,
        args.snapshot_table,
    )
    job.drain(_build_transport(args).subscribe(spark))
    log.info("Consumed %d messages and rejected %d of them", job.consumed, job.rejected)


def convert(spark: SparkSession, args: Namespace) -> None:
    """Append the raw zone's CSV files to the Parquet history as one typed batch."""
    history = ParquetTable(spark, args.history, args.partition_by, args.codec)
    conversion.convert_raw_zone(
        args.raw, history, ParquetTable(spark, args.rejects), args.run_at
    )


def report(spark: SparkSession, args: Namespace) -> int:
    """Write the ranked keywords of the history's latest batch."""
    stop_words = _load_stop_words(spark, args)
    found = write_trend_report(
        spark, args.history, stop_words, args.output, args.top, args.latest_file
    )
    return 0 if found else EXIT_NO_INPUT


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the whole flow once, from the feeds to the keyword report."""
    inputs = (
        *_load_feeds(spark, args),
        _load_stop_words(spark, args),
        _build_transport(args),
    )
    run_pipeline(
        *inputs,
        args.folder,
        args.run_at,
        args.per_community,
        _build_intake(args),
        args.snapshot_table,
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Keep the snapshot, the history and the report in step with the messages."""
    job = TrendRefresh(
        spark,
        args.folder,
        _load_stop_words(spark, args),
        _build_intake(args),
        args.snapshot_table,
    )
    job.start(
        _build_transport(args).subscribe(spark), None if args.once else args.every
    ).awaitTermination()


def crawl(spark: SparkSession, args: Namespace) -> None:
    """Infer the columns of the raw zone's CSV files and register them as a table."""
    columns = Crawler(spark, args.table, args.output).crawl(
        RawZone.in_folder(spark, args.raw)
    )
    columns.orderBy("position").show(100, False)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the daily keyword table for a range of days, by default all."""
    history = ParquetTable(spark, args.history).read()
    DailyKeywordTable(spark, args.output).backfill(
        history, _load_stop_words(spark, args), args.first_day, args.last_day
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Copy the history into few files per day."""
    history = (
        ParquetTable(spark, args.history)
        .read()
        .withColumn("file_id", F.xxhash64(F.input_file_name()))
    )
    compaction.compact(history, args.output, args.target_file_mb << 20, args.codec)


def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Copy the history without the posts that have been withdrawn."""
    withdrawals.copy_without_withdrawn(
        ParquetTable(spark, args.history).read(), args.output, args.bodies
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of input tables; show its first rows, or write them all as Parquet."""
    result = discover_queries()[args.name](spark, args.data)
    if args.save_to:
        result.write.parquet(args.save_to)
    else:
        result.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job that the arguments name, and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.job is None:
        for name, function in discover_queries().items():
            print(f"{name:26}{getdoc(function)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wordtide").setLevel(logging.INFO)
    return args.job(build_session(args.master), args) or 0


def _load_feeds(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    """The submissions and the list of communities."""
    tables = Tables(spark, args.data)
    more = map(spark.read.schema(SUBMISSION_SCHEMA).parquet, args.more_feeds)
    return union_feeds(tables.read("submissions"), *more), tables.read("communities")


def _build_transport(args: Namespace) -> Transport:
    if args.brokers is None:
        return FolderTransport(args.topic, max_bytes=args.max_batch_bytes)
    return KafkaTransport(
        args.brokers,
        args.topic,
        os.getenv(USERNAME_ENV_VAR),
        os.getenv(PASSWORD_ENV_VAR, ""),
    )


def _build_intake(args: Namespace) -> Intake:
    return Intake(args.sanitize, allow_non_finite=not args.strict_numbers)


def _load_stop_words(spark: SparkSession, args: Namespace) -> StopWords:
    if args.stop_lists:
        return StopWords.from_lists(spark.read.parquet(args.stop_lists))
    return (
        StopWords.parse(*args.stop_words)
        if args.stop_words
        else StopWords.for_language("english")
    )


def _build_parser() -> ArgumentParser:
    options: dict[str, dict] = {
        "name": dict(
            choices=list(discover_queries()), metavar="NAME", help="see the job 'list'"
        ),
        "--data": dict(required=True, help="folder of input tables"),
        "--folder": dict(
            required=True, help="folder for the job's progress and outputs"
        ),
        "--raw": dict(required=True, help="folder of CSV files, read recursively"),
        "--history": dict(required=True, help="folder of the Parquet history"),
        "--rejects": dict(required=True, help="folder for rejected records"),
        "--output": dict(required=True, help="folder for the result"),
        "--save-to": dict(help="new folder for the result"),
        "--table": dict(required=True, help="name of the table in the catalog"),
        "--topic": dict(
            required=True, help="Kafka topic; without --brokers, a folder of JSON lines"
        ),
        "--brokers": dict(
            help=f"Kafka servers; logs in with ${USERNAME_ENV_VAR} and ${PASSWORD_ENV_VAR} if set"
        ),
        "--run-at": dict(
            type=datetime.fromisoformat,
            default=datetime.now(UTC),
            help="start of the run, in UTC",
        ),
        "--per-community": dict(
            type=int, default=POSTS_PER_COMMUNITY, help="posts to publish per community"
        ),
        "--no-sanitize": dict(
            dest="sanitize",
            action="store_false",
            help="keep punctuation and non-ASCII text",
        ),
        "--strict-numbers": dict(
            action="store_true",
            help='reject the "NaN" and "Infinity" that publish writes',
        ),
        "--snapshot-table": dict(
            help="register each snapshot in the catalog under this name"
        ),
        "--skipped": dict(
            required=True, help="folder for the listed communities that have no posts"
        ),
        "--max-batch-bytes": dict(
            type=int, help="bound on a micro-batch that is read from a folder"
        ),
        "--bodies": dict(
            nargs="+",
            default=withdrawals.WITHDRAWN_BODIES,
            help="the bodies that mark a withdrawal",
        ),
        "--keep-history": dict(
            action="store_true", help="also add the landed posts to the history"
        ),
        "--every": dict(default="10 minutes", help="interval between micro-batches"),
        "--once": dict(
            action="store_true", help="stop when the waiting messages are used up"
        ),
        "--top": dict(type=int, help="report only this many keywords"),
        "--latest-file": dict(
            action="store_true", help="read only the most recently modified file"
        ),
        "--more-feeds": dict(
            nargs="+",
            default=(),
            metavar="PATH",
            help="further Parquet tables of submissions",
        ),
        "--codec": dict(default="snappy", help="Parquet compression"),
        "--partition-by": dict(
            nargs="+",
            default=(),
            metavar="COLUMN",
            help="partition keys of the history",
        ),
        "--first-day": dict(type=date.fromisoformat),
        "--last-day": dict(type=date.fromisoformat),
        "--target-file-mb": dict(type=int, default=compaction.TARGET_FILE_BYTES >> 20),
    }
    parser = ArgumentParser(
        prog="wordtide",
        description="Ingest social posts and find their trending keywords.",
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one chosen by spark-submit"
    )
    jobs = parser.add_subparsers(required=True, metavar="JOB")
    jobs.add_parser("list", help="List the named queries.").set_defaults(job=None)

    def add(job: Callable, *flags: str, stop_words: bool = False) -> None:
        command = jobs.add_parser(
            job.__name__, help=getdoc(job), description=getdoc(job)
        )
        command.set_defaults(job=job)
        for flag in flags:
            command.add_argument(flag, **options[flag])
        if stop_words:
            source = command.add_mutually_exclusive_group()
            source.add_argument(
                "--stop-words",
                action="append",
                help="a comma-separated list; by default English",
            )
            source.add_argument(
                "--stop-lists",
                help="Parquet table of such lists, in a column 'entries'",
            )

    feeds = ("--data", "--more-feeds")
    transport = ("--topic", "--brokers", "--max-batch-bytes")
    intake = "--no-sanitize", "--strict-numbers", "--snapshot-table"
    add(publish, *feeds, *transport, "--skipped", "--run-at", "--per-community")
    add(land, "--folder", *transport, *intake, "--run-at", "--keep-history")
    add(
        convert,
        "--raw",
        "--history",
        "--rejects",
        "--run-at",
        "--codec",
        "--partition-by",
    )
    add(report, "--history", "--output", "--top", "--latest-file", stop_words=True)
    add(
        run,
        *feeds,
        "--folder",
        *transport,
        *intake,
        "--run-at",
        "--per-community",
        stop_words=True,
    )
    add(refresh, "--folder", *transport, *intake, "--every", "--once", stop_words=True)
    add(crawl, "--raw", "--table", "--output")
    add(backfill, "--history", "--output", "--first-day", "--last-day", stop_words=True)
    add(compact, "--history", "--output", "--target-file-mb", "--codec")
    add(withdraw, "--history", "--output", "--bodies")
    add(query, "name", "--data", "--save-to")
    return parser
