"""Tests comparing sketch estimates with exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from tests.comparison import run_sql
from tests.helpers import timestamp_at, create_df, rows, table
from wordtide.operators.keywords import StopWords
from wordtide.plans.sketches import queries, sql
from wordtide.plans.sketches.frequencies import KeywordCountSketch
from wordtide.plans.sketches.vocabulary import VocabularySummaries


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(statement: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()]


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_vocabulary_is_within_tolerance(spark, data_dir):
    daily_counts = sorted(run_exact_query(sql.EXACT_VOCABULARY, data_dir))
    expected = [
        (day, occurrences, approx_count(words), approx_count(cumulative))
        for day, occurrences, words, cumulative in daily_counts
    ]
    assert rows(queries.approx_vocabulary(spark, data_dir)) == expected


def test_approx_weekly_post_counts_are_within_tolerance(spark, data_dir):
    expected = [
        (*group_key, approx_count(count))
        for *group_key, count in sorted(
            run_exact_query(sql.EXACT_WEEKLY_POSTS, data_dir)
        )
    ]
    assert rows(queries.approx_rolling_posts(spark, data_dir)) == expected


def test_reports_all_heavy_hitters_within_error_bounds(spark, data_dir):
    counts = {
        word: latest + earlier
        for word, latest, earlier in run_exact_query(sql.EXACT_KEYWORD_COUNTS, data_dir)
    }
    total = sum(counts.values())
    heavy_hitters = rows(queries.approx_heavy_keywords(spark, data_dir))
    assert {word for word, count in counts.items() if count >= 0.001 * total} <= {
        word for word, _, _ in heavy_hitters
    }
    for word, estimate, reported_total in heavy_hitters:
        assert reported_total == total
        assert (
            0.0009 * total <= counts[word] <= estimate <= counts[word] + 0.0001 * total
        )


def test_approx_historical_keyword_counts_are_within_error_bounds(spark, data_dir):
    exact_counts = run_exact_query(sql.EXACT_KEYWORD_COUNTS, data_dir)
    historical_counts = {word: count for word, _, count in exact_counts}
    actual = rows(queries.approx_keyword_counts(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (word, latest) for word, latest, _ in exact_counts if latest
    )
    errors = sorted(estimate - historical_counts[word] for word, _, estimate in actual)
    assert errors[0] >= 0
    assert errors[len(errors) * 99 // 100] <= 0.0001 * sum(historical_counts.values())


def test_approx_score_percentiles_are_within_rank_error(spark, data_dir):
    scores_by_community = dict(run_exact_query(sql.SORTED_SCORES, data_dir))
    actual = rows(queries.approx_score_quantiles(spark, data_dir))
    assert {row[:2] for row in actual} == {
        (name, percentile)
        for name in scores_by_community
        for percentile in (50, 90, 99)
    }
    for community, percentile, post_count, score in actual:
        scores = scores_by_community[community]
        assert post_count == len(scores)
        assert score in scores
        assert bisect_left(scores, score) <= (percentile / 100 + 0.005) * post_count
        assert bisect_right(scores, score) >= (percentile / 100 - 0.005) * post_count


def test_date_range_queries_merge_incremental_daily_summaries(spark, tmp_path):
    summaries = VocabularySummaries(spark, str(tmp_path))
    for day, title in enumerate(["a b", "b c", "x y z"]):
        summaries.summarize(
            table(
                spark,
                "post_history",
                [{"batch_at": timestamp_at(days=day), "title": title}],
            ),
            StopWords(),
        )
    assert summaries.distinct_keywords(date(2025, 3, 1), date(2025, 3, 2)) == 3
    assert rows(summaries.growth(), "words_so_far") == [(2,), (3,), (6,)]


def test_count_sketch_size_stays_bounded_across_batches(spark, tmp_path):
    sketch = KeywordCountSketch(spark, str(tmp_path), depth=3, width=16)
    counts_df = create_df(
        spark, "word string, count bigint", [(f"w{n}", n) for n in range(200)]
    )
    sketch.add(counts_df)
    sketch.add(counts_df)
    assert sketch.counters.read().count() <= 3 * 16
    assert all(
        estimate >= 2 * count for _, count, estimate in rows(sketch.estimate(counts_df))
    )
