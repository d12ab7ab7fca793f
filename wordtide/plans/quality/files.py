"""Data quality checks for files in the raw and curated zones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.joins import lookup_join
from wordtide.operators.records import CsvFiles
from wordtide.schema import POST_FIELDS
from wordtide.sources.history import is_data_file


def detect_header_drift(
    records: DataFrame, expected_columns: Sequence[str] = POST_FIELDS
) -> DataFrame:
    """Compare each CSV file's header with ``expected_columns`` and count its total and invalid records."""
    csv_files = CsvFiles.of(records)
    record_counts = csv_files.records.groupBy("file_id").agg(
        F.count("*").alias("records"), F.count("reason").alias("bad_records")
    )
    header = F.col("header")
    expected_header = F.lit(list(expected_columns))
    status = (
        F.when(header == expected_header, "standard")
        .when(F.sort_array(header) == F.sort_array(expected_header), "reordered")
        .otherwise("different")
    )
    extra_columns = F.filter(
        header, lambda name: ~F.array_contains(expected_header, name)
    )
    return csv_files.headers.join(record_counts, "file_id", "left").select(
        "file_id",
        status.alias("status"),
        F.array_join(F.array_except(expected_header, header), ",").alias(
            "missing_columns"
        ),
        F.array_join(extra_columns, ",").alias("extra_columns"),
        F.zeroifnull("records").alias("records"),
        F.zeroifnull("bad_records").alias("bad_records"),
    )


def audit_zone(
    file_listing: DataFrame, history: DataFrame, prefix: str = "curated/"
) -> DataFrame:
    """Reconcile the storage file listing with the history table's row counts.

    A file is ``unlisted`` if it has rows but is not listed as a data file, ``empty`` if it has no rows,
    ``unfinished`` if its folder has no ``_SUCCESS`` marker, and otherwise ``ok``.
    """
    path = F.col("file_path")
    folder = F.left(
        path, F.length(path) - F.length(F.substring_index(path, "/", -1))
    ).alias("folder")
    committed = (
        file_listing.filter(path.endswith("/_SUCCESS"))
        .select(folder, F.lit(True).alias("finished"))
        .distinct()
    )
    data_files = file_listing.filter(is_data_file(prefix)).select(
        "file_id", "file_path", folder
    )
    status = (
        F.when(path.isNull(), "unlisted")
        .when(F.col("count").isNull(), "empty")
        .when(F.col("finished").isNull(), "unfinished")
        .otherwise("ok")
    )
    return (
        lookup_join(data_files, committed, ["folder"], "left")
        .join(history.groupBy("file_id").count(), "file_id", "full")
        .select(
            "file_id",
            "file_path",
            F.zeroifnull("count").alias("row_count"),
            status.alias("status"),
        )
    )
