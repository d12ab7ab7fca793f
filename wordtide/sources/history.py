"""Parquet tables in the curated zone, written by appending batches or overwriting partitions."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from wordtide.functions.clock import DAY, MICROS_PER_SECOND
from wordtide.operators.periods import get_latest_batch
from wordtide.schema import STORED_POST_SCHEMA
from wordtide.storage import exists, glob, get_existing_paths, touch


@dataclass(frozen=True)
class ParquetTable:
    """A folder of Parquet files, optionally partitioned by ``partition_keys``."""

    spark: SparkSession
    folder: str
    partition_keys: Sequence[str] = ()
    codec: str = "snappy"

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        if exists(self.spark, self._index):
            raise ValueError(
                f"{self.folder} is divided into deliveries, beside which these rows would not be read"
            )
        self._writer(df).mode("append").parquet(self.folder)

    def append_once(self, df: DataFrame, delivery_id: int) -> None:
        """Write a delivery to its own partition idempotently: reusing a ``delivery_id`` overwrites that partition.

        The delivery is indexed by the day and timestamp of its latest batch, observed during the write.
        """
        folder = f"{self.folder}/delivery={delivery_id}"
        observation = Observation()
        observed = df.observe(
            observation, F.unix_micros(F.max("batch_at")).alias("newest")
        )
        self._writer(observed).mode("overwrite").parquet(folder)
        if self.partition_keys and not glob(self.spark, f"{folder}/*=*"):
            # The input was empty, so Spark optimized away the rebalance shuffle along with the observation.
            return
        max_micros = observation.get["newest"]
        if max_micros is not None:
            touch(
                self.spark,
                f"{self._index}/{max_micros // (DAY * MICROS_PER_SECOND)}/{max_micros}/{delivery_id}",
            )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if not self.partition_keys:
            raise ValueError(
                "a table without partition keys has no partitions to replace"
            )
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.folder)

    def read(self, schema: StructType = STORED_POST_SCHEMA) -> DataFrame:
        """Read all rows using ``schema``. Return an empty DataFrame if the folder does not exist yet."""
        return (
            self.spark.read.schema(schema)
            .parquet(*get_existing_paths(self.spark, self.folder))
            .select(schema.names)
        )

    def read_deliveries(
        self, delivery_ids: Iterable[int], schema: StructType = STORED_POST_SCHEMA
    ) -> DataFrame:
        """Read the given deliveries written by ``append_once``, without listing any other files."""
        folders = (
            f"{self.folder}/delivery={delivery_id}" for delivery_id in delivery_ids
        )
        return self.spark.read.schema(schema).parquet(*folders)

    def newest_deliveries(self) -> tuple[int | None, list[int]]:
        """Return the latest ``batch_at`` in microseconds and that batch's delivery IDs, using only the index."""
        max_day = max(self._numbers_in(self._index), default=None)
        max_micros = max(self._numbers_in(f"{self._index}/{max_day}"), default=None)
        return max_micros, self._numbers_in(f"{self._index}/{max_day}/{max_micros}")

    def read_latest_batch(self) -> DataFrame:
        """Read the rows with the latest ``batch_at``. Older deliveries, if any, are neither listed nor read."""
        _, delivery_ids = self.newest_deliveries()
        return get_latest_batch(
            self.read_deliveries(delivery_ids) if delivery_ids else self.read()
        )

    def files(self) -> DataFrame:
        """List the ``file_path`` and ``modified_at`` of every Parquet file, including files with no rows."""
        paths = get_existing_paths(self.spark, self.folder)
        listing = self.spark.read.load(
            paths, "binaryFile", pathGlobFilter="*.parquet", recursiveFileLookup=True
        )
        return listing.select(
            F.col("path").alias("file_path"),
            F.col("modificationTime").alias("modified_at"),
        )

    def read_latest_file(self, schema: StructType = STORED_POST_SCHEMA) -> DataFrame:
        """Read only the most recently modified file."""
        latest = latest_file(self.files()).collect()
        return self.spark.read.schema(schema).parquet(
            *(file.file_path for file in latest)
        )

    @property
    def _index(self) -> str:
        return f"{self.folder}/_batches"

    def _numbers_in(self, folder: str) -> list[int]:
        return [
            int(path.rpartition("/")[2])
            for path in glob(self.spark, f"{folder}/[-0-9]*")
        ]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.partition_keys:
            # Rebalance so each small partition is written as one file and large ones are split across tasks.
            df = df.hint("rebalance", *self.partition_keys)
        return df.write.partitionBy(*self.partition_keys).option(
            "compression", self.codec
        )


@dataclass(frozen=True)
class DailyTable:
    """A table of ``columns`` partitioned by ``day``, so selected days can be read without listing the others.

    Rows are deduplicated on read, which makes the table an idempotent sink for replayed micro-batches.
    """

    spark: SparkSession
    folder: str
    columns: StructType

    def add(self, df: DataFrame) -> None:
        typed = df.select(
            "day", *(F.col(field.name).cast(field.dataType) for field in self.columns)
        )
        ParquetTable(self.spark, self.folder, ["day"]).append(typed)

    def read(self, days: DataFrame | None = None) -> DataFrame:
        """Read all partitions, or only those in ``days``. At most one row per calendar day is collected."""
        if days is None:
            folders = [self.folder]
        else:
            folders = [
                f"{self.folder}/day={day}"
                for (day,) in days.select("day").distinct().collect()
            ]
        schema = StructType([*self.columns, StructField("day", DateType())])
        existing_folders = [folder for folder in folders if exists(self.spark, folder)]
        reader = self.spark.read.schema(schema).options(
            **{"basePath": self.folder} if existing_folders else {}
        )
        return reader.parquet(*existing_folders).distinct()


def is_data_file(prefix: str) -> Column:
    """Check whether ``file_path`` is a Parquet file under ``prefix`` rather than a marker or temporary file."""
    return F.col("file_path").startswith(prefix) & F.col("file_path").endswith(
        ".parquet"
    )


def latest_file(listing: DataFrame) -> DataFrame:
    """Return the most recently modified file in the listing, breaking ties by descending path."""
    return listing.orderBy(F.desc("modified_at"), F.desc("file_path")).limit(1)
