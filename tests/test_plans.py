"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from tests.helpers import get_query_plan
from wordtide.registry import discover_queries
from wordtide.storage import CHECKPOINT_SETTING, scratch_folder, get_shared_folder

QUERIES = discover_queries()


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("word_count", {"title", "text_content"}),
        ("top_keywords", {"batch_at", "title", "text_content"}),
        ("approx_score_quantiles", {"post_id", "community", "score", "fetched_at"}),
        ("crossposted_titles", {"post_id", "community", "title", "fetched_at"}),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, name, columns):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(QUERIES[name](spark, sample_dir))
    )
    assert set(re.findall(r"(\w+):", schema)) == columns


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("latest_batch_scan", "EqualTo(batch_at"),
        ("latest_file_scan", "EqualTo(file_id"),
        ("rising_keywords", "GreaterThan(batch_at"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, name, pushed):
    assert pushed in get_query_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name", ["top_keywords", "community_keywords", "keyword_lifecycle", "tokenize"]
)
def test_text_is_tokenized_once_without_python_udfs(spark, sample_dir, name):
    plan = get_query_plan(QUERIES[name](spark, sample_dir))
    assert plan.count("regexp_extract_all") == 1
    assert "Python" not in plan


def test_posts_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    assert re.search(
        r"row_number\(\), 1, Partial",
        get_query_plan(QUERIES["combine_text"](spark, sample_dir)),
    )


def test_scratch_folders_are_unique_and_under_shared_checkpoint_folder(spark):
    first_path = scratch_folder(spark, "work")
    second_path = scratch_folder(spark, "work")
    assert first_path != second_path
    assert first_path.startswith(get_shared_folder(spark))
    assert spark.conf.get(CHECKPOINT_SETTING, "") in first_path
