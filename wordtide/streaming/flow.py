"""Feed publishing and the end-to-end pipeline from feeds to the keyword report."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wordtide.functions.clock import as_utc, format_run_label
from wordtide.operators.keywords import StopWords
from wordtide.operators.messages import encode_posts
from wordtide.operators.posts import project_posts
from wordtide.plans.ingest.publishing import POSTS_PER_COMMUNITY, publish_newest
from wordtide.plans.trends.charts import write_trend_report
from wordtide.sources.history import ParquetTable
from wordtide.sources.journal import Journal
from wordtide.sources.report import KeywordReport
from wordtide.sources.transport import Transport
from wordtide.streaming.consumer import (
    INTERNAL_INGEST,
    DEFAULT_INGEST,
    Intake,
    PostLanding,
)
from wordtide.streaming.job import StreamJob


class FeedRelay(StreamJob):
    """Publishes one message per fetched row in a stream. Relays that share a transport need a unique ``name``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        transport: Transport,
        name: str = "relay",
    ):
        super().__init__(spark, folder)
        self.transport, self.name = transport, name

    def transform(self, stream: DataFrame) -> DataFrame:
        return encode_posts(project_posts(stream))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.transport.publish(batch, f"{self.name}-{batch_id}")


def run_pipeline(
    submissions: DataFrame,
    communities: DataFrame,
    stop_words: StopWords,
    transport: Transport,
    folder: str,
    run_at: datetime,
    per_community: int = POSTS_PER_COMMUNITY,
    options: Intake = INTERNAL_INGEST,
    table: str | None = None,
) -> KeywordReport:
    """Run every stage once: publish, consume, land as CSV, append to the history table, and report on the new batch.

    Each stage reads the previous stage's output, and the snapshot is registered as ``table`` if given. If the last
    run was interrupted, this call resumes it with its original timestamp instead of starting a new run.
    """
    spark = submissions.sparkSession
    journal = Journal(spark, f"{folder}/runs")
    started_at = as_utc(run_at).isoformat()
    run = journal.last()
    if run is None or (run["state"] == "finished" and run["started_at"] != started_at):
        run = journal.append(started_at=started_at, state="started")
    run_at = datetime.fromisoformat(run["started_at"])

    if run["state"] == "started":
        skipped_table = ParquetTable(spark, f"{folder}/skipped")
        publish_newest(
            submissions,
            communities,
            transport,
            format_run_label(run_at),
            skipped_table,
            per_community,
        )
        journal.append(**run | {"state": "published"})

    landing = run_landing(transport.subscribe(spark), folder, run_at, table, options)
    report = KeywordReport(spark, f"{folder}/report")
    write_trend_report(spark, landing.history.folder, stop_words, report.folder)
    journal.append(**run | {"state": "finished"})
    return report


def run_landing(
    messages: DataFrame,
    folder: str,
    run_at: datetime,
    table: str | None,
    options: Intake = DEFAULT_INGEST,
) -> PostLanding:
    """Land pending messages as the snapshot, register it as ``table``, and append its typed rows to the history."""
    return PostLanding(
        messages.sparkSession, folder, run_at, options, keep_history=True, table=table
    ).drain(messages)
