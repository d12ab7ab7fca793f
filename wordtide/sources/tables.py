"""Input tables for the named queries, each stored as a file or directory at ``<folder>/<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, TimestampType

from wordtide.operators.keywords import StopWords
from wordtide.operators.posts import get_latest_posts
from wordtide.schema import (
    MESSAGE_SCHEMA,
    POST_FIELDS,
    POST_TYPES,
    SUBMISSION_SCHEMA,
    TEXT_FIELDS,
    build_schema,
)
from wordtide.storage import size_in_bytes

SCHEMAS = {
    "submissions": SUBMISSION_SCHEMA,
    "post_messages": MESSAGE_SCHEMA,
    "raw_records": build_schema(
        file_id=LongType(), record_no=LongType(), record_text=StringType()
    ),
    "raw_posts": build_schema(
        row_id=LongType(),
        batch_at=TimestampType(),
        **dict.fromkeys(POST_FIELDS, StringType()),
    ),
    "post_history": build_schema(
        file_id=LongType(), batch_at=TimestampType(), **POST_TYPES
    ),
    "zone_files": build_schema(
        file_id=LongType(), file_path=StringType(), modified_at=TimestampType()
    ),
    "story_posts": build_schema(
        post_id=LongType(),
        posted_at=TimestampType(),
        **dict.fromkeys(TEXT_FIELDS, StringType()),
    ),
    "variant_posts": build_schema(
        post_id=LongType(), **dict.fromkeys(TEXT_FIELDS, StringType())
    ),
    "communities": build_schema(entry_no=LongType(), community=StringType()),
    "stop_lists": build_schema(list_no=LongType(), entries=StringType()),
}

# Spark's minimum split size for file scans.
_MIN_SPLIT_BYTES = 4 << 20
# Minimum input size that justifies a separate text processing task.
_MIN_TASK_BYTES = 256 << 10


@dataclass(frozen=True)
class Tables:
    """Reads the tables in a directory using their declared schemas.

    With ``spread``, a table too small to be split across the available cores is repartitioned, which speeds up
    expensive text processing downstream. Large tables are unaffected.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, spread: bool = False) -> DataFrame:
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        return self._spread(df, name) if spread else df

    def stream(self, name: str, spread: bool = False) -> DataFrame:
        # The file stream source requires a directory or a glob pattern; the braces turn the path into a glob.
        df = self.spark.readStream.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{{{name}.parquet}}"
        )
        return self._spread(df, name) if spread else df

    def posts(self) -> DataFrame:
        """Return one row per post, taken from its latest fetch."""
        return get_latest_posts(self.read("submissions"))

    def stop_words(self) -> StopWords:
        return StopWords.from_lists(self.read("stop_lists"))

    def _spread(self, df: DataFrame, name: str) -> DataFrame:
        table_bytes = size_in_bytes(self.spark, self.path(name))
        num_partitions = min(
            self.spark.sparkContext.defaultParallelism, table_bytes // _MIN_TASK_BYTES
        )
        num_splits = table_bytes // _MIN_SPLIT_BYTES + 1
        return (
            df.repartition(num_partitions) if num_partitions >= 2 * num_splits else df
        )
