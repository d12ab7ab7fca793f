"""Schema inference and catalog registration for the raw zone.

The crawler stores a column profile for every file version it has seen and parses only new or changed files.
Column order can vary between raw files, but CSV tables resolve columns by position, so the registered table is
backed by typed Parquet data. New files are appended incrementally. The data is fully rewritten to a new folder
only when a file is modified or deleted, or a column's type changes.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.casts import infer_narrowest_type, type_inference_aggs
from wordtide.functions.clock import utc_day
from wordtide.operators.joins import Lookup
from wordtide.operators.ranking import with_previous_row
from wordtide.operators.records import CsvFiles, get_cell_by_name
from wordtide.sources.catalog import Columns, CrawledTable, normalize_catalog_columns
from wordtide.sources.journal import Journal
from wordtide.sources.raw_files import read_csv_files
from wordtide.sources.versioned import VersionedTable
from wordtide.storage import get_existing_paths, uri_to_literal_path, materialize

_FILE_VERSION_KEYS = ["file_id", "signature"]
_SUMMARY_SCHEMA = """file_id string, signature bigint, column_name string, place int, filled_cells bigint,
    all_bigint boolean, all_double boolean, all_boolean boolean"""
_CRAWLS_PER_COMPACTION = 64


@dataclass(frozen=True)
class RawZone:
    """A file listing (``file_id``, ``signature``) and a ``parse`` function that takes a DataFrame of file IDs."""

    files: DataFrame
    parse: Callable[[DataFrame], CsvFiles]

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Build a zone from a folder, detecting changes by size and mtime. Unchanged files are not opened."""
        listing = spark.read.load(
            get_existing_paths(spark, folder), "binaryFile", recursiveFileLookup=True
        )
        files = listing.select(
            F.col("_metadata.file_path"), F.xxhash64("length", "modificationTime")
        ).toDF(*_FILE_VERSION_KEYS)

        def parse(selected: DataFrame) -> CsvFiles:
            # Spark needs the file list on the driver to plan any scan, so this adds no new scalability limit.
            return read_csv_files(
                spark,
                *(
                    uri_to_literal_path(row.file_id)
                    for row in selected.toLocalIterator()
                ),
            )

        return cls(materialize(files), parse)

    @classmethod
    def of_records(cls, records: DataFrame) -> Self:
        """Build a zone from archived records, detecting changes by a checksum of each file's records."""
        records = records.withColumn("file_id", F.col("file_id").cast("string"))
        files = records.groupBy("file_id").agg(
            F.bit_xor(F.xxhash64("record_no", "record_text")).alias("signature")
        )
        return cls(
            materialize(files),
            lambda selected: CsvFiles.of(records, selected.select("file_id")),
        )


class Crawler:
    """Keeps ``table`` in sync with a raw zone. Column profiles and table data are stored under ``folder``."""

    def __init__(self, spark: SparkSession, table: str, folder: str):
        self.folder = folder
        self.entry = CrawledTable(spark, table)
        self._summaries = VersionedTable(spark, f"{folder}/summaries", _SUMMARY_SCHEMA)
        self._journal = Journal(spark, f"{folder}/journal")

    def crawl(self, zone: RawZone) -> DataFrame:
        """Register all files and return each column's ``position``, ``data_type``, ``files`` and ``filled_cells``."""
        columns_df = self._infer(zone, zone.files.withColumn("crawl", F.lit(0)))
        self._register(
            zone, zone.files, dict(_iter_crawl_schemas(columns_df)).get(0, [])
        )
        return columns_df.drop("crawl").dropna(subset="column_name")

    def crawl_daily(self, zone: RawZone, listing: DataFrame) -> DataFrame:
        """Crawl each day's listed files separately and return the schema changes between crawls.

        A ``change`` is ``added``, ``removed`` or ``retyped``; the first crawl adds every column. The final table
        contains the last day's files, and columns found only in earlier crawls are marked as deprecated.
        """
        file_days = listing.select(
            F.col("file_id").cast("string"), utc_day("modified_at").alias("crawl")
        )
        files = materialize(zone.files.join(file_days, "file_id"))
        columns_df = self._infer(zone, files)
        last_day, schema, seen_names = None, [], set()
        for day, day_schema in _iter_crawl_schemas(columns_df):
            seen_names.update(name for name, _ in normalize_catalog_columns(schema))
            last_day, schema = day, day_schema
        self._register(
            zone, files.filter(F.col("crawl") == F.lit(last_day)), schema, seen_names
        )
        return _changes(columns_df)

    def _infer(self, zone: RawZone, files: DataFrame) -> DataFrame:
        """Infer the columns for each ``crawl`` in ``files``. An unreadable header yields a row with a null name."""
        new_files = Lookup(
            files.join(self._summaries.read(), _FILE_VERSION_KEYS, "left_anti").select(
                _FILE_VERSION_KEYS
            )
        )
        if new_files.row_count:
            version = self._summaries.latest_version() + 1
            self._summaries.write(
                new_files.join(
                    _profile_columns(zone.parse(new_files.table)), ["file_id"]
                ),
                version,
            )
            if (version + 1) % _CRAWLS_PER_COMPACTION == 0:
                self._summaries.compact()

        profiles = self._summaries.read().join(files, _FILE_VERSION_KEYS)
        type_aggs = [
            F.bool_and(name).alias(name)
            for name in profiles.columns
            if name.startswith("all_")
        ]
        filled = F.sum("filled_cells").alias("filled_cells")
        per_position = profiles.groupBy("crawl", "column_name", "place").agg(
            F.count("*").alias("files"), filled, *type_aggs
        )
        most_common_position = (
            F.min_by("place", F.struct(-F.col("files"), "place")) + 1
        ).alias("position")
        file_count = F.sum("files").alias("files")
        per_column = per_position.groupBy("crawl", "column_name").agg(
            most_common_position, file_count, filled, *type_aggs
        )
        data_type = infer_narrowest_type(F.struct("*")).alias("data_type")
        return materialize(
            per_column.select(
                "crawl", "column_name", "position", data_type, "files", "filled_cells"
            )
        )

    def _register(
        self,
        zone: RawZone,
        files: DataFrame,
        schema: Columns,
        seen_names: set[str] | None = None,
    ) -> None:
        location = (
            self._rows_of(zone, files.select(_FILE_VERSION_KEYS), schema)
            if schema
            else self.folder
        )
        self.entry.follow(schema, location, seen_names or ())

    def _rows_of(self, zone: RawZone, files: DataFrame, schema: Columns) -> str:
        """Sync the typed Parquet data with ``files`` and return its location."""
        spark = files.sparkSession
        checkpoint = self._journal.last()
        layout = [
            [header, *column]
            for (header, _), column in zip(
                schema, normalize_catalog_columns(schema), strict=True
            )
        ]
        generation, pending = uuid.uuid4().hex, files
        if (
            checkpoint
            and checkpoint["complete"]
            and all(column in layout for column in checkpoint["layout"])
        ):
            loaded = spark.read.schema(files.schema).parquet(
                f"{self.folder}/{checkpoint['generation']}/files"
            )
            if loaded.join(files, _FILE_VERSION_KEYS, "left_anti").isEmpty():
                generation = checkpoint["generation"]
                pending = materialize(
                    files.join(loaded, _FILE_VERSION_KEYS, "left_anti")
                )

        folder = f"{self.folder}/{generation}"
        if not pending.isEmpty():
            self._journal.append(generation=generation, complete=False)
            typed_columns = (
                _cast_cell(header, data_type).alias(name)
                for header, name, data_type in layout
            )
            zone.parse(pending).accepted().select(*typed_columns).write.mode(
                "append"
            ).parquet(f"{folder}/rows")
            pending.write.mode("append").parquet(f"{folder}/files")
            self._journal.append(generation=generation, complete=True, layout=layout)
        return f"{folder}/rows"


def _profile_columns(files: CsvFiles) -> DataFrame:
    """Return the first header position, non-empty cell count and compatible types for each file and column."""
    is_first_occurrence = (
        F.array_position("header", F.col("column_name")) == F.col("place") + 1
    )
    columns_df = files.headers.select(
        "file_id", "header", F.posexplode_outer("header").alias("place", "column_name")
    )
    cell = F.col("cell")
    type_stats = (
        files.accepted()
        .withColumn("column_name", F.explode(F.array_distinct("header")))
        .select(
            "file_id",
            "column_name",
            get_cell_by_name(F.col("column_name")).alias("cell"),
        )
        .filter(cell != "")
        .groupBy("file_id", "column_name")
        .agg(F.count("*").alias("filled_cells"), *type_inference_aggs(cell))
    )
    positions = columns_df.filter(is_first_occurrence | F.isnull("column_name")).drop(
        "header"
    )
    return positions.join(type_stats, ["file_id", "column_name"], "left").fillna(
        0, "filled_cells"
    )


def _iter_crawl_schemas(columns_df: DataFrame) -> Iterator[tuple[object, Columns]]:
    """Yield each crawl with its ordered column names and types, fetching rows to the driver incrementally."""
    sorted_rows = columns_df.orderBy(
        "crawl", "position", "column_name"
    ).toLocalIterator()
    for crawl, rows in groupby(sorted_rows, lambda row: row.crawl):
        yield crawl, [
            (row.column_name, row.data_type)
            for row in rows
            if row.column_name is not None
        ]


def _changes(columns_df: DataFrame) -> DataFrame:
    crawl_pairs = with_previous_row(columns_df.select("crawl").distinct(), "crawl")
    crawl_pairs = crawl_pairs.select(
        F.col("crawl").alias("crawl_day"), "previous.crawl"
    )
    named_df = columns_df.dropna(subset="column_name")
    old_df = named_df.join(crawl_pairs, "crawl").select(
        "crawl_day", "column_name", F.col("data_type").alias("old_type")
    )
    new_df = named_df.select(
        F.col("crawl").alias("crawl_day"),
        "column_name",
        F.col("data_type").alias("new_type"),
    )
    change_type = (
        F.when(F.col("old_type").isNull(), "added")
        .when(F.col("new_type").isNull(), "removed")
        .when(F.col("old_type") != F.col("new_type"), "retyped")
    )
    diff_df = old_df.join(new_df, ["crawl_day", "column_name"], "full").filter(
        change_type.isNotNull()
    )
    return diff_df.select(
        "crawl_day", "column_name", change_type.alias("change"), "old_type", "new_type"
    )


def _cast_cell(header: str, data_type: str) -> Column:
    return F.nullif(get_cell_by_name(F.lit(header)), F.lit("")).cast(data_type)
