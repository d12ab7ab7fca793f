"""Tests that results do not depend on executor-local state."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.comparison import assert_same_rows
from wordtide.registry import discover_queries
from wordtide.storage import stored, temporary_tables


def simulate_executor_loss(spark) -> None:
    """Simulate executor loss by discarding all shuffle outputs and cached blocks."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize("name", ["trending_keywords", "ingest_lag", "keyword_pairs"])
def test_result_can_be_recomputed_after_executor_loss(
    spark, at_scale, awkward_dir, name
):
    result_df = discover_queries()[name](spark, awkward_dir)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)


def test_temporary_tables_removes_only_tables_stored_in_its_scope(spark):
    outer_df = stored(spark.range(3))
    with temporary_tables(spark):
        temp_files = [
            Path(urlparse(uri).path) for uri in stored(outer_df.distinct()).inputFiles()
        ]
        assert temp_files and all(map(Path.exists, temp_files))
    simulate_executor_loss(spark)
    assert not any(map(Path.exists, temp_files))
    assert outer_df.count() == 3
