"""Query wrappers for the streaming jobs: each streams an input table to completion and returns the stored output."""

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import POLL_INTERVAL, utc_day
from wordtide.functions.common import sum_or_zero
from wordtide.operators.periods import get_last_day_start, split_last_day
from wordtide.schema import MESSAGE_SCHEMA, POST_FIELDS
from wordtide.sources.history import ParquetTable
from wordtide.sources.tables import Tables
from wordtide.sources.transport import FolderTransport
from wordtide.storage import scratch_folder, small_frame
from wordtide.streaming import alerts, arrivals, counts
from wordtide.streaming.consumer import (
    LOSSLESS_INGEST,
    Intake,
    MessageTrace,
    PostArchive,
    PostLanding,
    TrendRefresh,
)
from wordtide.streaming.crossposts import Crossposts
from wordtide.streaming.flow import FeedRelay, run_pipeline, run_landing
from wordtide.streaming.stories import StoryTracker, messages_to_posts


def stream_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the entire topic and return its valid posts, unsanitized."""
    archive = PostArchive(
        spark, scratch_folder(spark, "consumer"), Intake(sanitize=False)
    )
    archive.drain(Tables(spark, data_dir).stream("post_messages", spread=True))
    return archive.history.read().select(*POST_FIELDS)


def stream_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fetched row after a lossless publish and consume round trip."""
    topic = FolderTransport(scratch_folder(spark, "topic"))
    relay = FeedRelay(spark, scratch_folder(spark, "relay"), topic)
    relay.drain(Tables(spark, data_dir).stream("submissions", spread=True))
    archive = PostArchive(
        spark, scratch_folder(spark, "consumer"), LOSSLESS_INGEST
    ).drain(topic.subscribe(spark))
    return archive.history.read().select(*POST_FIELDS)


def land_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer once and return the sanitized CSV snapshot."""
    landing = PostLanding(spark, scratch_folder(spark, "consumer"), datetime.now(UTC))
    return landing.drain(
        Tables(spark, data_dir).stream("post_messages", spread=True)
    ).snapshot.read()


def posts_to_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline once, starting from the feeds, and return the keyword report."""
    tables = Tables(spark, data_dir)
    report = run_pipeline(
        tables.read("submissions"),
        tables.read("communities"),
        tables.stop_words(),
        FolderTransport(scratch_folder(spark, "topic")),
        scratch_folder(spark, "flow"),
        datetime.now(UTC),
    )
    return report.read()


def stream_trend_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword report for every ten-minute batch in the topic."""
    tables = Tables(spark, data_dir)
    job = TrendRefresh(spark, scratch_folder(spark, "refresh"), tables.stop_words())
    return job.drain(tables.stream("post_messages", spread=True)).result()


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for three consumer runs sharing a checkpoint: earlier days, the last day, and no new input."""
    folder = scratch_folder(spark, "consumer")
    topic = ParquetTable(spark, scratch_folder(spark, "topic"))
    messages_per_run = [
        *split_last_day(
            Tables(spark, data_dir).read("post_messages", spread=True), "arrived_at"
        ),
        None,
    ]
    started_at, run_metrics = datetime.now(UTC), []
    for run_no, messages in enumerate(messages_per_run, start=1):
        if messages is not None:
            topic.append(messages)
        run = PostLanding(
            spark,
            folder,
            started_at + timedelta(seconds=run_no * POLL_INTERVAL),
            keep_history=True,
        )
        run.drain(spark.readStream.schema(MESSAGE_SCHEMA).parquet(topic.folder))
        history_totals = (
            run.history.read().agg(F.count("*"), sum_or_zero("score")).first()
        )
        run_metrics.append(
            (
                run_no,
                run.consumed,
                run.rejected,
                run.snapshot.read().count(),
                *history_totals,
            )
        )
    schema = """run_no int, consumed bigint, rejected bigint,
        snapshot_rows bigint, history_rows bigint, history_score bigint"""
    return small_frame(spark, schema, run_metrics)


def landing_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column profile of ``landed_posts`` and the history row count after each daily load."""
    messages = (
        Tables(spark, data_dir)
        .read("post_messages")
        .withColumn("day", utc_day("arrived_at"))
    )
    messages_by_day = ParquetTable(spark, scratch_folder(spark, "days"), ["day"])
    messages_by_day.append(messages)
    folder = scratch_folder(spark, "landing")
    topic = ParquetTable(spark, scratch_folder(spark, "topic"))
    populated_count_exprs = [
        F.count_if(F.col(name).cast("string").rlike("[a-zA-Z0-9]"))
        for name in POST_FIELDS
    ]

    profiles = []
    for (day,) in sorted(messages.select("day").distinct().collect()):
        topic.append(
            spark.read.schema(MESSAGE_SCHEMA).parquet(
                f"{messages_by_day.folder}/day={day}"
            )
        )
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(topic.folder)
        run = run_landing(stream, folder, datetime.combine(day, time()), "landed_posts")
        if run.consumed > run.rejected:
            table = spark.table("landed_posts")
            history_rows = run.history.read().count()
            table_rows, *populated_counts = table.agg(
                F.count("*"), *populated_count_exprs
            ).first()
            for index, (name, data_type) in enumerate(table.dtypes):
                profiles.append(
                    (
                        day,
                        name,
                        index + 1,
                        data_type,
                        table_rows,
                        populated_counts[index],
                        history_rows,
                    )
                )
    schema = """run_day date, column_name string, position int, data_type string,
        table_rows bigint, filled_cells bigint, history_rows bigint"""
    return small_frame(spark, schema, profiles)


def stream_message_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message with its transport partition and offset, and whether it was stored or rejected."""
    folder = scratch_folder(spark, "trace")
    topic = FolderTransport(scratch_folder(spark, "topic"))
    messages_per_run = split_last_day(
        Tables(spark, data_dir).read("post_messages"), "arrived_at"
    )
    for run_no, messages in enumerate(messages_per_run, start=1):
        topic.publish(messages, f"send-{run_no}", order=["arrived_at", "message_id"])
        trace = MessageTrace(spark, folder, run_no).drain(topic.subscribe(spark))
    return trace.result()


def stream_keyword_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running all-time keyword totals for the topic."""
    return _run_to_completion(
        counts.RunningTotals, Tables(spark, data_dir), "post_messages"
    )


def stream_hourly_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keywords by post creation hour, accepting messages up to a day late."""
    return _run_to_completion(
        counts.HourlyCounts, Tables(spark, data_dir), "post_messages"
    )


def stream_sliding_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 keywords per 24-hour window, sliding every six hours."""
    return _run_to_completion(
        counts.SlidingTopKeywords, Tables(spark, data_dir), "post_history"
    )


def stream_keyword_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize title keyword mentions and return the episodes with at least three mentions."""
    return _run_to_completion(
        counts.KeywordEpisodes, Tables(spark, data_dir), "submissions"
    )


def stream_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's posts, dropping copies sent by later polls and retries."""
    job = arrivals.NewPosts(spark, scratch_folder(spark, "new-posts"))
    return job.drain(
        Tables(spark, data_dir).stream("post_messages", spread=True)
    ).result()


def stream_late_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose post is over a day older than the newest post already seen in their partition."""
    job = arrivals.LatePosts(spark, scratch_folder(spark, "late-posts"))
    return job.drain(
        Tables(spark, data_dir).stream("post_messages", spread=True)
    ).result()


def stream_score_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per post for each score threshold it reaches: 10, 100 or 1000."""
    job = alerts.ScoreAlerts(spark, scratch_folder(spark, "score-alerts"))
    return job.drain(Tables(spark, data_dir).stream("submissions")).result()


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly keyword spikes on the last day, using the preceding days as the baseline."""
    tables = Tables(spark, data_dir)
    is_last_day = F.col("batch_at") >= get_last_day_start(
        tables.read("post_history"), "batch_at"
    )
    baseline_posts = tables.read("post_history", spread=True).filter(~is_last_day)
    job = alerts.SpikeAlerts(
        spark,
        scratch_folder(spark, "spike-alerts"),
        tables.stop_words(),
        baseline_posts,
    )
    return job.drain(tables.stream("post_history").filter(is_last_day)).result()


def stream_crossposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each post to the earliest same-title post in another community within the preceding six hours."""
    job = Crossposts(spark, scratch_folder(spark, "crossposts"))
    return job.drain(Tables(spark, data_dir).stream("submissions")).result()


def story_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track stories in the topic's posts by day, including when they start, split, merge and end."""
    tables = Tables(spark, data_dir)
    tracker = StoryTracker(spark, scratch_folder(spark, "stories"), tables.stop_words())
    return tracker.drain(
        messages_to_posts(tables.stream("post_messages", spread=True))
    ).result()


def story_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track stories in a stream of decoded posts by day, including when they start, split, merge and end."""
    tables = Tables(spark, data_dir)
    tracker = StoryTracker(spark, scratch_folder(spark, "stories"), tables.stop_words())
    return tracker.drain(
        tables.stream("story_posts", spread=True).withColumn(
            "day", utc_day("posted_at")
        )
    ).result()


def _run_to_completion(
    job_class: type[counts.KeywordJob], tables: Tables, source_table: str
) -> DataFrame:
    job = job_class(
        tables.spark, scratch_folder(tables.spark, "keywords"), tables.stop_words()
    )
    return job.drain(tables.stream(source_table, spread=True)).result()
