import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables, write_tables
from wordtide import settings
from wordtide.session import CLUSTER_DEFAULTS, build_session
from wordtide.storage import configured

pytest.register_assert_rewrite("tests.comparison")

# Force small tables through the large-table code paths, in a time zone with daylight saving time.
# Codegen is disabled to match Spark's interpreted fallback when generated code grows too large.
LARGE_SCALE_CONF = {
    **CLUSTER_DEFAULTS,
    settings.BROADCAST_THRESHOLD_BYTES.key: "0",
    settings.MAX_INLINE_STOP_WORDS.key: "0",
    settings.ROWS_PER_CHUNK.key: "5",
    settings.SALT_BUCKETS.key: "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.files.maxPartitionBytes": "4000",
    "spark.sql.files.openCostInBytes": "100",
    "spark.sql.optimizer.windowGroupLimitThreshold": "2",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))
