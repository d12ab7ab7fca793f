"""Test analytical queries on small inputs with hand-computed expected results."""

import math
from datetime import date

from pytest import approx

from tests.awkward import write_tables
from tests.helpers import timestamp_at, rows
from wordtide.plans.history.queries import batch_overlap
from wordtide.plans.ingest.queries import poll_coverage
from wordtide.plans.trends.queries import (
    keyword_bursts,
    keyword_forecast,
    rank_changes,
    trend_example_posts,
)


def write_daily_history(data_dir, **daily_counts: list[int]) -> str:
    """Write one post per day, with a title that repeats each word according to its count for that day."""
    days = zip(*daily_counts.values(), strict=True)
    titles = (
        "".join(
            f"{word} " * count for word, count in zip(daily_counts, day, strict=True)
        )
        for day in days
    )
    return write_tables(
        data_dir,
        post_history=[
            dict(batch_at=timestamp_at(days=n), title=text)
            for n, text in enumerate(titles)
        ],
    )


def test_burst_requires_three_standard_deviations_above_previous_week(spark, tmp_path):
    data_dir = write_daily_history(
        tmp_path,
        sudden=[1, 1, 1, 1, 1, 1, 1, 6],
        small=[0, 0, 0, 0, 0, 0, 0, 4],
        noisy=[14, 0, 0, 0, 0, 0, 0, 16],
        noisier=[14, 0, 0, 0, 0, 0, 0, 17],
    )
    assert rows(
        keyword_bursts(spark, data_dir),
        "word",
        "batch_day",
        "count",
        "baseline_mean",
        "z_score",
    ) == [
        ("noisier", date(2025, 3, 8), 17, 2, approx(15 / math.sqrt(24))),
        ("sudden", date(2025, 3, 8), 6, 1, 5),
    ]


def test_forecast_extrapolates_linear_trend_over_all_days(spark, tmp_path):
    data_dir = write_daily_history(
        tmp_path,
        up=[1, 2, 3, 4],
        down=[6, 4, 2, 0],
        gap=[2, 0, 2, 2],
        brief=[9, 9, 0, 0],
    )
    assert rows(keyword_forecast(spark, data_dir)) == [
        ("down", 12, -2, 0),
        ("gap", 6, 0.2, 2),
        ("up", 10, 1, 5),
    ]


def test_rank_changes_track_entries_exits_and_moves(spark, tmp_path):
    data_dir = write_daily_history(
        tmp_path, a=[5, 5], b=[3, 2], c=[2, 3], d=[1, 0], e=[0, 1]
    )
    changes = [row[1:] for row in rows(rank_changes(spark, data_dir))]
    assert changes[:4] == [
        (word, rank, None, "entered") for rank, word in enumerate("abcd", start=1)
    ]
    assert changes[4:] == [
        ("a", 1, 1, "same"),
        ("b", 3, 2, "down"),
        ("c", 2, 3, "up"),
        ("d", None, 4, "left"),
        ("e", 4, None, "entered"),
    ]


def test_batch_overlap_counts_new_carried_over_and_returning_posts(spark, tmp_path):
    batches = ["aab", "bc", "abd"]
    history = [
        dict(batch_at=timestamp_at(hours=hour), title=title)
        for hour, titles in enumerate(batches)
        for title in titles
    ]
    overlaps = rows(batch_overlap(spark, write_tables(tmp_path, post_history=history)))
    assert [row[1:] for row in overlaps] == [
        (3, 2, 2, 0, 0),
        (2, 2, 1, 1, 0),
        (3, 3, 1, 1, 1),
    ]


def test_poll_limit_of_one_misses_post_that_is_never_latest(spark, tmp_path):
    submissions = [
        dict(
            post_id=post_id,
            community="A",
            created_utc=float(post_id),
            fetched_at=timestamp_at(minutes=10 * poll),
        )
        for poll, post_ids in enumerate([(1, 2), (1, 2), (2, 3)])
        for post_id in post_ids
    ]
    data_dir = write_tables(
        tmp_path, submissions=submissions, communities=[dict(entry_no=1, community="a")]
    )
    assert rows(poll_coverage(spark, data_dir)) == [
        ("a", 1, 3, 2, 3),
        *(("a", n, 3, 3, 6) for n in (10, 100, 1000)),
    ]


def test_shorter_example_post_ranks_higher(spark, tmp_path):
    titles = ["tide moon moon", "tide", "moon moon"]
    submissions = [
        dict(post_id=n, community="a", fetched_at=timestamp_at(), title=title)
        for n, title in enumerate(titles)
    ]
    examples_df = trend_example_posts(
        spark, write_tables(tmp_path, submissions=submissions)
    ).filter("word = 'tide'")
    assert rows(examples_df, "rank", "post_id", "relevance") == [
        (1, 1, approx(math.log(1.6) * 2.2 / 1.75)),
        (2, 0, approx(math.log(1.6) * 2.2 / 2.65)),
    ]
