"""Tests for the curated zone and the persisted tables derived from it."""

import os
from datetime import date
from random import Random

import pytest

from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    timestamp_at,
    list_data_files,
    create_df,
    get_query_plan,
    rows,
    measure_shuffle_write,
    collect_stage_metrics,
    table,
    read_output_text,
)
from wordtide.operators.keywords import StopWords, count_keywords_and_posts
from wordtide.operators.posts import get_latest_posts
from wordtide.plans.history.compaction import compact, summarize_compaction
from wordtide.plans.history.current_state import CurrentPosts, KeywordTotals
from wordtide.plans.history.loading import (
    HistoryByBatch,
    HistoryByCreationDay,
    compute_batch_totals,
)
from wordtide.plans.history.withdrawals import remove_withdrawn_posts
from wordtide.plans.quality.validation import validate
from wordtide.plans.trends.backfill import DailyKeywordTable
from wordtide.plans.trends.charts import write_trend_report
from wordtide.plans.trends.search import KeywordIndex
from wordtide.sources import versioned
from wordtide.sources.history import ParquetTable
from wordtide.sources.journal import Journal
from wordtide.sources.versioned import VersionedTable
from wordtide.storage import configured, glob

NO_STOP_WORDS = StopWords()


def history(spark, *posts: dict):
    return table(
        spark,
        "post_history",
        [{"batch_at": timestamp_at(), "file_id": 0} | post for post in posts],
    )


def fetches(spark, *fetch_rows: tuple):
    records = [
        dict(post_id=post_id, fetched_at=timestamp_at(hours=hour), title=title)
        for post_id, hour, title in fetch_rows
    ]
    return table(spark, "submissions", records)


def test_report_ranks_entire_latest_batch_and_overwrites_previous_report(
    spark, tmp_path
):
    history_table = ParquetTable(spark, str(tmp_path / "history"))
    report_path = str(tmp_path / "report")
    history_table.append(history(spark, {"title": "old"}))
    assert write_trend_report(spark, history_table.folder, NO_STOP_WORDS, report_path)
    for title in ("null b", "b nan", "a b null"):
        history_table.append(
            history(spark, {"title": title, "batch_at": timestamp_at(minutes=10)})
        )

    assert write_trend_report(spark, history_table.folder, NO_STOP_WORDS, report_path)
    assert read_output_text(report_path) == "b,3\nnull,2\na,1\nnan,1\n"
    assert write_trend_report(
        spark, history_table.folder, NO_STOP_WORDS, report_path, limit=2
    )
    assert read_output_text(report_path) == "b,3\nnull,2\n"


def test_missing_or_empty_history_leaves_report_unchanged(spark, tmp_path):
    report_path = str(tmp_path / "report")
    ParquetTable(spark, str(tmp_path / "full")).append(
        history(spark, {"title": "kept"})
    )
    ParquetTable(spark, str(tmp_path / "no-rows")).append(history(spark))
    (tmp_path / "no-files").mkdir()
    write_results = [
        write_trend_report(spark, str(tmp_path / name), NO_STOP_WORDS, report_path)
        for name in ("full", "no-rows", "no-files", "missing")
    ]
    assert write_results == [True, False, False, False]
    assert read_output_text(report_path) == "kept,1\n"


def test_read_latest_file_selects_parquet_file_by_modification_time(spark, tmp_path):
    history_table = ParquetTable(spark, str(tmp_path / "history"))
    assert history_table.read_latest_file().isEmpty()

    def add_file(modified_at: int, *posts: dict) -> None:
        existing_files = set(list_data_files(tmp_path))
        history_table.append(history(spark, *posts).coalesce(1))
        (path,) = set(list_data_files(tmp_path)) - existing_files
        os.utime(path, (modified_at, modified_at))

    add_file(2000, {"title": "newer"})
    add_file(1000, {"title": "older"})
    assert rows(history_table.read_latest_file(), "title") == [("newer",)]
    add_file(3000)
    assert history_table.read_latest_file().isEmpty()


def test_late_posts_append_files_to_existing_day_partitions(spark, tmp_path):
    history_table = HistoryByCreationDay(spark, str(tmp_path))
    posts_df = history(spark, {"created_utc": 86400.0}, {})
    history_table.append(posts_df)
    existing_files = set(list_data_files(tmp_path))
    history_table.append(posts_df)
    assert existing_files < set(list_data_files(tmp_path))
    assert rows(history_table.read(posts_df.schema).groupBy("created_day").count()) == [
        (None, 2),
        (date(1970, 1, 2), 2),
    ]


def test_redelivered_batch_overwrites_only_its_partition(spark, tmp_path):
    history_table = HistoryByBatch(spark, str(tmp_path))
    later_post = {"batch_at": timestamp_at(days=1), "score": 2}
    history_table.deliver(history(spark, {}, later_post))
    first_batch_file = list_data_files(tmp_path)[0]
    history_table.deliver(history(spark, later_post, later_post, later_post))
    assert rows(
        compute_batch_totals(history_table.read(history(spark).schema)),
        "row_count",
        "score_sum",
    ) == [(1, 0), (3, 6)]
    assert first_batch_file.exists()


def test_upsert_ignores_stale_and_duplicate_fetches(spark, tmp_path):
    current_posts = CurrentPosts(spark, str(tmp_path))
    current_posts.merge(fetches(spark, (1, 5, "new"), (2, 5, "set"), (3, 5, "quiet")))
    updates_df = fetches(spark, (1, 1, "stale"), (2, 6, None), (4, 6, "fresh"))
    current_posts.merge(updates_df)
    expected = [
        (1, "new", "updated"),
        (2, None, "updated"),
        (3, "quiet", "kept"),
        (4, "fresh", "inserted"),
    ]
    assert rows(current_posts.read(), "post_id", "title", "action") == expected

    snapshot = rows(current_posts.read().drop("action"))
    current_posts.merge(updates_df)
    assert rows(current_posts.read().drop("action")) == snapshot


def test_incremental_totals_match_full_recount_with_out_of_order_and_replayed_batches(
    spark, tmp_path
):
    submissions = generate_edge_case_tables()["submissions"]
    totals = KeywordTotals(spark, str(tmp_path), NO_STOP_WORDS)
    for batch in (submissions[:150], submissions[100:], submissions[:150]):
        totals.merge(table(spark, "submissions", batch))
    expected_df = count_keywords_and_posts(
        get_latest_posts(table(spark, "submissions", submissions)), NO_STOP_WORDS
    )
    assert rows(totals.read(), "word", "count", "posts") == rows(expected_df)
    assert totals.read().filter("count <> previous_count").isEmpty()


def test_uncommitted_merge_does_not_affect_totals(spark, tmp_path, monkeypatch):
    totals = KeywordTotals(spark, str(tmp_path), NO_STOP_WORDS)
    totals.merge(fetches(spark, (1, 0, "gone stays")))
    with monkeypatch.context() as patch:
        patch.setattr(totals.posts, "commit", lambda changes: None)
        totals.merge(fetches(spark, (2, 1, "lost stays")))
    assert rows(totals.read(), "word", "count") == [("gone", 1), ("stays", 1)]
    totals.merge(fetches(spark, (1, 2, "stays stays")))
    assert rows(totals.read()) == [("stays", 2, 1, 1)]


def test_versions_are_immutable_and_compaction_preserves_read_results(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), "k string, v int", key=["k"])
    for version, records in [
        (0, [("a", 1), ("b", 1)]),
        (1, [("a", 2)]),
        (1, [("a", 99)]),
    ]:
        versioned_table.write(
            create_df(spark, versioned_table.columns, records), version
        )
    versioned_table.compact()
    versioned_table.write(create_df(spark, versioned_table.columns, [("b", 3)]), 2)
    versioned_table.write(create_df(spark, versioned_table.columns, [("b", 99)]), 3)
    (tmp_path / "changes/0/3/_SUCCESS").unlink()

    assert rows(versioned_table.read_with_version()) == [("a", 2, 1), ("b", 3, 2)]
    assert rows(versioned_table.read(before=1)) == [("a", 1), ("b", 1)]
    assert rows(versioned_table.read(among=create_df(spark, "k string", [("b",)]))) == [
        ("b", 3)
    ]
    assert versioned_table.superseded_folders() == [
        f"{tmp_path}/changes/0/0",
        f"{tmp_path}/changes/0/1",
    ]
    assert not any(
        folder in path
        for folder in versioned_table.superseded_folders()
        for path in versioned_table.read().inputFiles()
    )


def test_unkeyed_rows_are_compacted_once_and_old_versions_are_not_listed(
    spark, tmp_path, monkeypatch
):
    versioned_table = VersionedTable(spark, str(tmp_path), "v int")
    glob_patterns = []
    for versions in ([0, 1], [300, 600], [601]):
        for version in versions:
            versioned_table.write(create_df(spark, "v int", [(version,)]), version)
        versioned_table.compact()
    monkeypatch.setattr(
        versioned,
        "glob",
        lambda session, pattern: glob_patterns.append(pattern)
        or glob(session, pattern),
    )

    assert rows(versioned_table.read()) == [(0,), (1,), (300,), (600,), (601,)]
    assert not any(
        f"/changes/{bucket}/" in pattern
        for pattern in glob_patterns
        for bucket in (0, 1)
    )
    assert rows(spark.read.parquet(f"{tmp_path}/folds/span-600"), "v") == [
        (300,),
        (600,),
    ]
    assert rows(versioned_table.read(before=600)) == [(0,), (1,), (300,)]


def test_report_skips_files_from_older_deliveries(spark, tmp_path):
    history_table = ParquetTable(spark, str(tmp_path / "history"))
    for delivery_id, hours in enumerate([0, 1, 25, 50, 49, 50, 2]):
        post = {
            "batch_at": timestamp_at(hours=hours),
            "title": "new" if hours == 50 else "old",
        }
        history_table.append_once(table(spark, "post_history", [post]), delivery_id)
        if hours != 50:
            for path in list_data_files(
                f"{history_table.folder}/delivery={delivery_id}"
            ):
                path.write_bytes(b"corrupted for this test")
    assert write_trend_report(
        spark, history_table.folder, StopWords(), str(tmp_path / "report")
    )
    assert read_output_text(tmp_path / "report") == "new,2\n"


def test_delivery_is_indexed_without_rereading_data(spark, tmp_path):
    history_table = ParquetTable(spark, str(tmp_path))
    posts_df = table(
        spark,
        "post_history",
        [{"batch_at": timestamp_at(hours=hours)} for hours in (1, 3, 3, 2)] + [{}],
    )
    stages = collect_stage_metrics(
        spark, lambda: history_table.append_once(posts_df, 4)
    )
    assert [stage.inputRecords() for stage in stages] == [0]
    assert history_table.newest_deliveries() == (
        timestamp_at(hours=3).timestamp() * 1_000_000,
        [4],
    )
    assert history_table.read().count() == 5


@pytest.mark.parametrize("partition_keys", [[], ["title"]])
@pytest.mark.parametrize("kept", ["false", "title = 'absent'", "title = 'undated'"])
def test_delivery_without_batch_timestamp_is_not_indexed(
    spark, tmp_path, partition_keys, kept
):
    source_table = ParquetTable(spark, str(tmp_path / "source"))
    source_table.append(table(spark, "post_history", [{"title": "undated"}]))
    history_table = ParquetTable(spark, str(tmp_path / "history"), partition_keys)
    history_table.append_once(source_table.read().filter(kept), 0)
    assert history_table.newest_deliveries() == (None, [])


def test_journal_returns_last_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.last() is None
    for number in range(18):
        journal.append(number=number)
        assert (len(journal), journal.last()) == (number + 1, {"number": number})


def test_removes_all_copies_of_withdrawn_post(spark):
    nan = float("nan")
    posts = [
        ("A, b!", nan, "[withdrawn]"),
        ("A b", nan, "x"),
        ("a b", nan, "kept"),
        (None, None, "withdrawn"),
    ]
    posts += [("?", None, "x"), ("", 1.0, "kept"), ("", 1.0, "kept")]
    history_df = create_df(
        spark, "title string, created_utc double, text_content string", posts
    )
    assert rows(remove_withdrawn_posts(history_df), "text_content") == [("kept",)] * 3


def test_versions_are_committed_when_success_markers_are_disabled(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), "v int")
    with configured(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        versioned_table.write(create_df(spark, "v int", [(1,)]), 0)
    assert rows(versioned_table.read()) == [(1,)]


def test_compaction_respects_target_size_without_increasing_file_count(spark, tmp_path):
    rng = Random(1)
    multi_file_posts = [
        {"file_id": n % 40, "text_content": rng.randbytes(100).hex()}
        for n in range(400)
    ]
    single_file_posts = [
        {"file_id": 99, "batch_at": timestamp_at(days=1), "text_content": "x" * 9000}
    ] * 10
    source_df = history(spark, *multi_file_posts, *single_file_posts)
    compacted_df = compact(
        source_df, str(tmp_path / "compacted"), target_file_bytes=10_000
    )
    assert rows(compacted_df.drop("batch_day")) == rows(source_df)
    assert rows(summarize_compaction(compacted_df), "files_before", "files_after") == [
        (1, 1),
        (40, 5),
    ]
    with pytest.raises(Exception, match="already exists"):
        compact(source_df, str(tmp_path / "compacted"))


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    titles = ["a b", "a b b", "a", "a"]
    source_df = history(
        spark,
        *(
            {"batch_at": timestamp_at(days=day), "title": title}
            for day, title in enumerate(titles)
        ),
    )
    daily_table = DailyKeywordTable(spark, str(tmp_path / "daily"))
    daily_table.backfill(source_df, NO_STOP_WORDS)
    daily_table.backfill(
        source_df, StopWords.of(["a"]), date(2025, 3, 2), date(2025, 3, 3)
    )
    assert [(day.day, *rest) for day, *rest in rows(daily_table.read())] == [
        (1, "a", 1, 1, 0.5),
        (1, "b", 1, 1, 0.5),
        (2, "b", 2, 1, 1.0),
        (4, "a", 1, 1, 1.0),
    ]


def test_index_lookup_prunes_to_one_bucket(spark, tmp_path):
    posts_df = create_df(
        spark,
        "post_id bigint, title string, text_content string",
        [(1, "the x y", "y"), (2, "x", "3 y")],
    )
    index = KeywordIndex(spark, str(tmp_path / "index"))
    index.build(posts_df, StopWords.of(["the"]))
    assert rows(index.lookup("y")) == [("y", 1, 2, 2, True), ("y", 2, 1, 2, False)]
    plan = get_query_plan(index.lookup("y"))
    assert "PartitionFilters: [isnotnull(bucket" in plan
    assert "EqualTo(word,y)" in plan


def test_index_build_shuffles_each_entry_only_once(spark, tmp_path):
    records = [(n, "b a b", "c a") for n in range(50)] + [
        (50, None, None),
        (51, None, "a"),
    ]
    posts_df = create_df(
        spark, "post_id bigint, title string, text_content string", records
    )
    index = KeywordIndex(spark, str(tmp_path / "index"))
    shuffle_records, _ = measure_shuffle_write(
        spark, lambda: index.build(posts_df, StopWords())
    )
    entries = ("a", 2, 2, True), ("b", 2, 1, True), ("c", 1, 4, False)
    expected = [(word, n, *rest) for word, *rest in entries for n in range(50)] + [
        ("a", 51, 1, 1, False)
    ]
    assert rows(index.read()) == sorted(expected)
    assert shuffle_records == len(expected)


def test_validation_routes_every_row_to_clean_or_quarantine(spark, tmp_path):
    valid_post = {"title": "fine", "created_utc": timestamp_at(seconds=600).timestamp()}
    validate(
        history(
            spark,
            valid_post,
            valid_post,
            valid_post | {"title": " ", "award_count": -1},
        ),
        str(tmp_path / "posts"),
    )
    assert (
        rows(spark.read.parquet(str(tmp_path / "posts/verdict=clean")), "title")
        == [("fine",)] * 2
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "posts/verdict=quarantine"))
    assert rows(quarantine_df, "broken_rules") == [(["bad_title", "bad_count"],)]
