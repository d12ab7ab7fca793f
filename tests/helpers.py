"""Helpers for building test inputs and inspecting outputs."""

import json
from collections.abc import Callable
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.awkward import START, to_arrow_table
from wordtide.sources.tables import SCHEMAS
from wordtide.storage import small_frame

create_df = small_frame


def table(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Missing keys become null."""
    return spark.createDataFrame(to_arrow_table(name, records))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    collected = map(tuple, df.select(*columns or "*").collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def make_message(number: int, arrived_at: datetime = START, **post) -> dict:
    return dict(
        message_id=number,
        partition_no=0,
        offset_no=number,
        arrived_at=arrived_at,
        payload=json.dumps(post),
    )


def list_data_files(folder: Path | str) -> list[Path]:
    return sorted(Path(folder).rglob("part-*"))


def read_output_text(folder: Path | str) -> str:
    return "".join(path.read_bytes().decode() for path in list_data_files(folder))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def measure_shuffle_write(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run ``action`` and return its total shuffle write as (records, bytes)."""
    stages = collect_stage_metrics(spark, action)
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the metrics for each of its stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


class FileStreamSource:
    """A directory-backed streaming source for an input table, populated one Parquet file at a time."""

    def __init__(self, spark: SparkSession, folder: Path, name: str = "post_messages"):
        self.spark = spark
        self.folder = folder
        self.name = name
        folder.mkdir()

    def deliver(self, records: list[dict]) -> DataFrame:
        """Write ``records`` to a new file and return a streaming DataFrame over the whole directory."""
        number = len(list_data_files(self.folder))
        pq.write_table(
            to_arrow_table(self.name, records), self.folder / f"part-{number}.parquet"
        )
        return self.stream()

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(SCHEMAS[self.name]).parquet(
            str(self.folder)
        )
