"""Parsing of CSV records using each file's own header.

The input has one row per record: ``file_id``, ``record_no`` and ``record_text``. The record with the lowest
``record_no`` in a file is its header.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.common import pushdown_barrier
from wordtide.functions.csv_cells import split_cells
from wordtide.operators.joins import Lookup


@dataclass(frozen=True)
class CsvFiles:
    """Parsed CSV files: their ``headers``, and their data ``records`` with ``cells`` and ``header`` arrays."""

    headers: DataFrame
    records: DataFrame

    @classmethod
    def of(cls, records: DataFrame, selected_files: DataFrame | None = None) -> Self:
        """Parse all files, or only those whose ``file_id`` is in ``selected_files``."""
        raw_headers = records.groupBy("file_id").agg(
            F.min("record_no").alias("header_no"),
            F.min_by("record_text", "record_no").alias("header"),
        )
        return cls.under(
            (
                raw_headers
                if selected_files is None
                else raw_headers.join(selected_files, "file_id")
            ),
            records,
        )

    @classmethod
    def under(cls, raw_headers: DataFrame, records: DataFrame) -> Self:
        """Parse the files in ``raw_headers``, which provides each file's ``header_no`` and ``header`` text."""
        # A malformed header is treated as having no columns, so every record in its file is rejected.
        headers = Lookup(
            raw_headers.withColumn(
                "header", F.coalesce(split_cells(F.col("header")), F.array())
            )
        )
        rejection_reason = (
            F.when(F.col("record_text") == "", "empty")
            .when(F.col("cells").isNull(), "badly_quoted")
            .when(F.size("cells") != F.size("header"), "wrong_width")
        )
        parsed = (
            headers.join(records, ["file_id"])
            .filter(F.col("record_no") != F.col("header_no"))
            .withColumn("cells", pushdown_barrier(split_cells(F.col("record_text"))))
            .withColumn("reason", rejection_reason)
        )
        return cls(headers.table.drop("header_no"), parsed.drop("header_no"))

    def accepted(self) -> DataFrame:
        """Return the records that are correctly quoted and have the same field count as their header."""
        return self.records.filter(F.col("reason").isNull()).drop(
            "reason", "record_text"
        )

    def rejected(self) -> DataFrame:
        """Return the invalid records with their raw text and rejection ``reason``."""
        return self.records.filter(F.col("reason").isNotNull()).drop("header", "cells")

    def columns(self, names: Iterable[str]) -> DataFrame:
        """Select the named columns from accepted records as strings, with null where a file lacks the column."""
        return self.accepted().select(
            *(get_cell_by_name(F.lit(name)).alias(name) for name in names)
        )


def get_cell_by_name(name: Column) -> Column:
    """Return a record's cell for column ``name``, using the first match if the header has duplicates."""
    return F.get("cells", F.array_position("header", name).cast("int") - 1)
