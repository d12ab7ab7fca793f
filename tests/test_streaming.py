"""Tests for streaming jobs covering micro-batch boundaries, out-of-order data, mid-write failures and restarts."""

from datetime import date
from itertools import combinations
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables, write_tables
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import (
    FileStreamSource,
    timestamp_at,
    list_data_files,
    create_df,
    make_message,
    rows,
    table,
    read_output_text,
)
from wordtide.functions.clock import HOUR
from wordtide.operators.keywords import StopWords
from wordtide.sources.history import ParquetTable
from wordtide.sources.snapshot import Snapshot
from wordtide.sources.tables import Tables
from wordtide.sources.transport import FolderTransport
from wordtide.streaming import alerts, arrivals, counts, flow, queries, sql
from wordtide.streaming.consumer import PostLanding, TrendRefresh
from wordtide.streaming.crossposts import Crossposts
from wordtide.streaming.flow import run_pipeline
from wordtide.streaming.job import StreamJob
from wordtide.streaming.stories import StoryTracker, messages_to_posts

NO_STOP_WORDS = StopWords()

# Synthetic message with a truncated JSON payload.
MALFORMED_MESSAGE = make_message(99) | {"payload": '{"title": "cut'}


def delete_last_commit(folder: str) -> None:
    """Delete the last checkpoint commit to simulate a post-write crash, so the next run replays that micro-batch."""
    commits_dir = Path(folder, "progress/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in list(commits_dir.iterdir()):
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def run_with_restarts(make_job, file_source: FileStreamSource, records: list[dict]):
    """Process the records in three runs, each with a new job instance, forcing a replay of the second."""
    chunk_size = len(records) // 3
    make_job().drain(file_source.deliver(records[:chunk_size]))
    delete_last_commit(
        make_job()
        .drain(file_source.deliver(records[chunk_size : 2 * chunk_size]))
        .folder
    )
    return make_job().drain(file_source.deliver(records[2 * chunk_size :]))


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch) -> None:
    monkeypatch.setattr(StreamJob, "compact_every", 2)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def topic(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "topic")


@pytest.mark.parametrize(
    ("job_type", "source", "expected"),
    [
        pytest.param(
            counts.RunningTotals,
            "post_messages",
            sql.STREAM_KEYWORD_TOTALS,
            id="totals",
        ),
        pytest.param(
            counts.HourlyCounts,
            "post_messages",
            sql.STREAM_HOURLY_KEYWORDS,
            id="hourly",
        ),
        pytest.param(
            counts.SlidingTopKeywords,
            "post_history",
            sql.STREAM_SLIDING_KEYWORDS,
            id="sliding",
        ),
        pytest.param(
            counts.KeywordEpisodes,
            "submissions",
            sql.STREAM_KEYWORD_EPISODES,
            id="episodes",
        ),
        pytest.param(
            TrendRefresh, "post_messages", sql.STREAM_TREND_REFRESH, id="refresh"
        ),
    ],
)
def test_keyword_jobs_are_invariant_to_batching_order_and_restarts(
    spark, awkward_dir, tmp_path, folder, job_type, source, expected
):
    stop_words = Tables(spark, awkward_dir).stop_words()
    file_source = FileStreamSource(spark, tmp_path / "in", source)
    job = run_with_restarts(
        lambda: job_type(spark, folder, stop_words),
        file_source,
        generate_edge_case_tables()[source],
    )
    assert_same_rows(job.result(), run_sql(expected, awkward_dir))


@pytest.mark.parametrize(
    ("job_type", "source", "expected"),
    [
        pytest.param(
            alerts.ScoreAlerts,
            "submissions",
            sql.STREAM_SCORE_ALERTS,
            id="score alerts",
        ),
        pytest.param(Crossposts, "submissions", sql.STREAM_CROSSPOSTS, id="crossposts"),
        pytest.param(
            arrivals.LatePosts, "post_messages", sql.STREAM_LATE_POSTS, id="late posts"
        ),
    ],
)
def test_post_jobs_are_invariant_to_batching_and_restarts(
    spark, awkward_dir, tmp_path, folder, job_type, source, expected
):
    file_source = FileStreamSource(spark, tmp_path / "in", source)
    job = run_with_restarts(
        lambda: job_type(spark, folder),
        file_source,
        generate_edge_case_tables()[source],
    )
    assert_same_rows(job.result(), run_sql(expected, awkward_dir))


def test_spike_counts_accumulate_across_micro_batches(spark, tmp_path, folder):
    baseline_df = table(
        spark,
        "post_history",
        [
            {"batch_at": timestamp_at(hours=hour), "title": "usual usual"}
            for hour in range(3)
        ],
    )
    live_posts = [
        {"batch_at": timestamp_at(days=1, minutes=minute), "title": "usual new"}
        for minute in range(9)
    ]
    file_source = FileStreamSource(spark, tmp_path / "in", "post_history")
    job = run_with_restarts(
        lambda: alerts.SpikeAlerts(spark, folder, NO_STOP_WORDS, baseline_df),
        file_source,
        live_posts,
    )
    assert rows(job.result(), "word", "count", "usual_count") == [("new", 9, 0.0)]
    job.drain(file_source.deliver(live_posts[:1]))
    assert rows(job.result(), "word", "count", "usual_count") == [
        ("new", 10, 0.0),
        ("usual", 10, 2.0),
    ]


def test_posts_are_deduplicated_across_restarts(spark, awkward_dir, topic, folder):
    job = run_with_restarts(
        lambda: arrivals.NewPosts(spark, folder),
        topic,
        generate_edge_case_tables()["post_messages"],
    )
    expected = run_sql(sql.STREAM_NEW_POSTS, awkward_dir)
    assert_same_rows(
        job.result().drop("message_id"), expected.drop_columns("message_id")
    )


def test_score_alert_is_updated_only_by_earlier_fetch(spark, tmp_path, folder):
    file_source = FileStreamSource(spark, tmp_path / "in", "submissions")
    job = alerts.ScoreAlerts(spark, folder)
    for hour, score in [(5, 20), (5, 20), (6, 30), (4, 10)]:
        job.drain(
            file_source.deliver(
                [
                    dict(
                        post_id=1,
                        community="c",
                        fetched_at=timestamp_at(hours=hour),
                        score=score,
                    )
                ]
            )
        )
    assert [
        rows(job.stored.read_changes(version), "score") for version in range(4)
    ] == [[(20,)], [], [], [(10,)]]


def test_watermark_evicts_old_window_state_but_preserves_counts(spark, topic, folder):
    job = counts.HourlyCounts(spark, folder, NO_STOP_WORDS, max_disorder=HOUR)
    for day in (0, 3):
        query = job.start(
            topic.deliver(
                [
                    make_message(
                        day,
                        timestamp_at(days=day),
                        title="a",
                        created_utc=timestamp_at(days=day).timestamp(),
                    )
                ]
            )
        )
        query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    assert rows(job.result(), "word", "count") == [("a", 1), ("a", 1)]


def test_run_without_valid_messages_leaves_snapshot_unchanged(spark, topic, folder):
    PostLanding(spark, folder, timestamp_at()).drain(
        topic.deliver([make_message(1, title="Kept, once!")])
    )
    job = PostLanding(spark, folder, timestamp_at(minutes=10)).drain(
        topic.deliver([MALFORMED_MESSAGE])
    )
    assert (job.consumed, job.rejected) == (1, 1)
    assert rows(job.snapshot.read(), "title") == [("Kept once",)]
    assert all(
        "run=2025-03-01_00-00-00" in path.parts
        for path in list_data_files(job.snapshot.path)
    )
    assert rows(job.rejects.read(), "message_id", "reason", "payload") == [
        (99, "malformed", MALFORMED_MESSAGE["payload"])
    ]


def test_failure_after_landing_causes_no_data_loss_or_duplicates(spark, topic, folder):
    class FailingPostLanding(PostLanding):
        def land(self, posts, batch_id):
            super().land(posts, batch_id)
            raise OSError("made-up failure")

    with pytest.raises(StreamingQueryException):
        FailingPostLanding(spark, folder, timestamp_at(), keep_history=True).drain(
            topic.deliver([make_message(1, title="a"), MALFORMED_MESSAGE])
        )
    job = PostLanding(spark, folder, timestamp_at(minutes=10), keep_history=True).drain(
        topic.deliver([make_message(2, title="b")])
    )
    assert (
        rows(job.snapshot.read(), "title")
        == rows(job.history.read(), "title")
        == [("a",), ("b",)]
    )
    assert job.rejects.read().count() == 1


def test_restart_fails_when_checkpoint_is_missing(spark, tmp_path, topic, folder):
    job = PostLanding(spark, folder, timestamp_at()).drain(
        topic.deliver([make_message(1, title="a")])
    )
    Path(folder, "progress").rename(tmp_path / "elsewhere")
    with pytest.raises(ValueError, match="is gone"):
        job.drain(topic.stream())


def test_report_contains_only_latest_batch(spark, topic, folder):
    job = TrendRefresh(spark, folder, NO_STOP_WORDS, table="refreshed")
    cases = [
        (make_message(1, timestamp_at(), title="spark rust"), "rust,1\nspark,1\n", 1),
        (make_message(2, timestamp_at(minutes=10), title="spark"), "spark,1\n", 1),
        (make_message(3, timestamp_at(minutes=19), title="Spark!"), "spark,2\n", 2),
        (make_message(4, timestamp_at(minutes=9), title="straggler"), "spark,2\n", 2),
        (MALFORMED_MESSAGE | {"arrived_at": timestamp_at(minutes=20)}, "spark,2\n", 2),
    ]
    for message, expected_report, expected_count in cases:
        job.drain(topic.deliver([message]))
        assert (read_output_text(job.report.path), job.snapshot.read().count()) == (
            expected_report,
            expected_count,
        )
        assert spark.table("refreshed").count() == expected_count
    assert job.history.read().count() == 4


def test_job_runs_with_processing_time_trigger(spark, topic, folder):
    job = counts.RunningTotals(spark, folder, NO_STOP_WORDS)
    query = job.start(topic.deliver([make_message(1, title="a a")]), every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert rows(job.result(), "word", "count") == [("a", 2)]


def test_pipeline_is_idempotent_for_same_run_time(spark, tmp_path, folder):
    texts = [
        ("Spark, Spark and Kafka!", "Streaming is great.\nDon't stop"),
        ("Rust for Spark", ""),
        ("python3 in the café", "Kafka - a log"),
        ("Rust for Spark", None),
    ]
    submissions = [
        dict(
            post_id=n,
            community="a",
            fetched_at=timestamp_at(),
            title=title,
            selftext=body,
        )
        for n, (title, body) in enumerate(texts)
    ]
    source_dfs = table(spark, "submissions", submissions), create_df(
        spark, "entry_no bigint, community string", [(1, "A")]
    )
    stop_words = StopWords.parse("the,is,and,for,a,in,don't")
    transport = FolderTransport(str(tmp_path / "topic"))
    for run_at, expected_count in [
        (timestamp_at(), 4),
        (timestamp_at(), 4),
        (timestamp_at(minutes=10), 8),
    ]:
        report = run_pipeline(*source_dfs, stop_words, transport, folder, run_at)
        expected_ranking = (
            "spark,4 kafka,2 rust,2 caf,1 dont,1 great,1 log,1 stop,1 streaming,1"
        )
        assert read_output_text(report.path).split() == expected_ranking.split()
        assert spark.read.parquet(f"{folder}/history").count() == expected_count


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (FolderTransport, "publish"),
        (Snapshot, "deliver"),
        (ParquetTable, "append_once"),
        (flow, "run_landing"),
    ],
)
def test_failed_pipeline_resumes_on_next_run(
    spark, tmp_path, folder, monkeypatch, owner, step
):
    def fail_after_step(*args):
        original_step(*args)
        raise OSError("made-up failure")

    submissions = [
        dict(post_id=n, community="a", fetched_at=timestamp_at(), title="tide", score=n)
        for n in range(2)
    ]
    source_dfs = table(spark, "submissions", submissions), create_df(
        spark, "entry_no bigint, community string", [(1, "a")]
    )
    pipeline_args = (
        *source_dfs,
        NO_STOP_WORDS,
        FolderTransport(str(tmp_path / "topic")),
        folder,
    )
    original_step = getattr(owner, step)
    with monkeypatch.context() as patch, pytest.raises(
        (OSError, StreamingQueryException)
    ):
        patch.setattr(owner, step, fail_after_step)
        run_pipeline(*pipeline_args, timestamp_at(), table="flowed")
    assert (
        read_output_text(
            run_pipeline(*pipeline_args, timestamp_at(hours=1), table="flowed").path
        )
        == "tide,2\n"
    )
    history_df = (
        ParquetTable(spark, f"{folder}/history")
        .read()
        .selectExpr("unix_seconds(batch_at)", "score")
    )
    assert rows(history_df) == [
        (timestamp_at().timestamp(), 0),
        (timestamp_at().timestamp(), 1),
    ]
    assert rows(spark.table("flowed"), "score") == [(0,), (1,)]


def test_detects_late_posts_with_folder_transport(spark, tmp_path, folder):
    transport = FolderTransport(
        str(tmp_path / "folder-topic"), partitions=1, max_bytes=1
    )
    for days in (11, 0):
        messages_df = table(
            spark,
            "post_messages",
            [make_message(0, created_utc=timestamp_at(days=days).timestamp())],
        )
        transport.publish(messages_df.select("payload"), f"day-{days}")
        job = arrivals.LatePosts(spark, folder).drain(transport.subscribe(spark))
    assert rows(job.result(), "message_id", "seconds_behind") == [(1, 11 * 24 * HOUR)]


@pytest.mark.parametrize("job_type", [Crossposts, StoryTracker])
def test_micro_batch_reads_only_affected_day_partitions(
    spark, tmp_path, folder, job_type
):
    job = (
        Crossposts(spark, folder)
        if job_type is Crossposts
        else StoryTracker(spark, folder, NO_STOP_WORDS)
    )
    file_source = FileStreamSource(spark, tmp_path / "in", "submissions")
    for day in (0, 5):
        # Corrupt the files in earlier day partitions so that any attempt to read them fails.
        for path in list_data_files(folder):
            path.write_bytes(b"corrupted")
        day_start = timestamp_at(days=day).timestamp()
        posts = [
            dict(
                post_id=day + n,
                community=f"c{n}",
                title="same title",
                created_utc=day_start + n,
            )
            for n in range(3)
        ]
        select_exprs = (
            "*",
            "selftext AS text_content",
            "to_date(timestamp_seconds(created_utc)) AS day",
        )
        job.drain(file_source.deliver(posts).selectExpr(*select_exprs))
    assert (
        len(
            {
                path.parts[-3]
                for path in list_data_files(folder)
                if "day=2025-03-06" in path.parts
            }
        )
        == 2
    )


def test_detects_stories_from_body_text_despite_noise(spark, tmp_path):
    # Synthetic vocabulary: three stories of eight keywords each, plus noise words.
    rng = Random(0)
    noise_words = ["".join(rng.choices("abcdefgh", k=3)) for _ in range(40)]
    story_keywords = [
        [prefix + suffix for suffix in "stuvwxyz"]
        for prefix in ("flood", "match", "vote")
    ]
    long_body_words = ["".join(rng.choices("ijklmnop", k=6)) for _ in range(3000)]
    posts = [
        dict(
            title=" ".join(rng.sample(noise_words, 4)),
            text_content=" ".join(
                rng.sample(story_keywords[n % 3], 6)
                + (rng.sample(noise_words, 2) if n else long_body_words)
            ),
            created_utc=timestamp_at(days=n // 300, minutes=n).timestamp(),
        )
        for n in range(600)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        post_messages=[make_message(n, **post) for n, post in enumerate(posts)],
    )
    lifecycle_states = [("birth", "continues"), ("continued", "open")]
    assert rows(
        queries.story_tracking(spark, data_dir), "story_id", "posts", "origin", "fate"
    ) == [
        (f"2025-03-01:{words[0]}", 100, *state)
        for words in story_keywords
        for state in lifecycle_states
    ]


def test_keyword_links_in_long_bodies_match_brute_force(spark, folder):
    rng = Random(0)
    posts_by_word = {
        f"word{n:03}": set(rng.sample(range(30), rng.randint(3, 15)))
        for n in range(400)
    }
    expected = {
        frozenset((a, b))
        for a, b in combinations(posts_by_word, 2)
        if len(posts_by_word[a] & posts_by_word[b])
        >= max(3, 0.4 * len(posts_by_word[a] | posts_by_word[b]))
    }
    mentions = [
        (date(2025, 3, 1), post_id, word, len(post_ids))
        for word, post_ids in posts_by_word.items()
        for post_id in post_ids
    ]
    schema = "day date, post_id long, node string, holders long"
    links = rows(
        StoryTracker(spark, folder, NO_STOP_WORDS)._links(
            create_df(spark, schema, mentions)
        )
    )
    assert len(links) == len(expected)
    assert set(map(frozenset, links)) == expected


def test_every_story_in_sample_data_has_posts(spark, sample_dir):
    actual = rows(queries.story_timeline(spark, sample_dir), "posts", "origin")
    assert actual[0][0] > 0
    assert {"birth", "continued"} <= {origin for _, origin in actual}


def test_stories_start_merge_split_and_end_regardless_of_arrival_order(
    spark, topic, folder
):
    titles_by_day = [
        ["quake hits coast", "port closed", "chess final"],
        ["quake hits coast port closed"],
        ["quake hits coast aid", "port closed"],
        ["quake aid"],
    ]
    posts = [
        dict(title=title, created_utc=timestamp_at(days=day, hours=hour).timestamp())
        for hour in (1, 2)
        for day, titles in reversed(list(enumerate(titles_by_day)))
        for title in titles
    ]
    unrelated_duplicates = [
        dict(title="nobody else", created_utc=timestamp_at().timestamp())
    ] * 3
    messages = [
        make_message(message_id, **post)
        for message_id, post in enumerate(posts + unrelated_duplicates)
    ]
    job = StoryTracker(spark, folder, NO_STOP_WORDS, min_posts=2)
    delete_last_commit(job.drain(messages_to_posts(topic.deliver(messages[:9]))).folder)
    job.drain(messages_to_posts(topic.deliver(messages[9:])))

    chess = "2025-03-01:chess"
    port = "2025-03-01:closed"
    quake = "2025-03-01:coast"
    port_split = "2025-03-03:closed"
    assert rows(job.result()) == [
        (chess, date(2025, 3, 1), 2, "chess final", "birth", None, "end", None),
        (port, date(2025, 3, 1), 2, "closed port", "birth", None, "merge", quake),
        (
            quake,
            date(2025, 3, 1),
            2,
            "coast hits quake",
            "birth",
            None,
            "continues",
            None,
        ),
        (
            quake,
            date(2025, 3, 2),
            2,
            "closed coast hits port quake",
            "continued",
            None,
            "continues",
            None,
        ),
        (
            quake,
            date(2025, 3, 3),
            2,
            "aid coast hits quake",
            "continued",
            None,
            "continues",
            None,
        ),
        (quake, date(2025, 3, 4), 2, "aid quake", "continued", None, "open", None),
        (port_split, date(2025, 3, 3), 2, "closed port", "split", quake, "end", None),
    ]
    assert rows(job.posts().groupBy("story_id").count()) == [
        (chess, 2),
        (port, 2),
        (quake, 8),
        (port_split, 2),
    ]
