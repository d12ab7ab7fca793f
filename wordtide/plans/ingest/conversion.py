"""Conversion of raw zone CSV files to the typed Parquet history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.mapping import apply_mapping
from wordtide.operators.posts import with_batch_timestamp, conform_to_schema
from wordtide.schema import POST_FIELDS
from wordtide.sources.history import ParquetTable
from wordtide.sources.raw_files import read_csv_files, write_records


def convert_raw_zone(
    raw_folder: str, history: ParquetTable, rejects: ParquetTable, batch_at: datetime
) -> None:
    """Append the records of all CSV files under ``raw_folder`` to the history as one batch of typed posts.

    Columns are resolved by name from each file's header: extra columns are dropped and missing ones are null. Records
    that are empty, badly quoted or have a different field count than their header are appended to ``rejects``.
    """
    csv_files = read_csv_files(history.spark, raw_folder)
    rejects.append(csv_files.rejected())
    history.append(
        with_batch_timestamp(
            conform_to_schema(apply_mapping(csv_files.columns(POST_FIELDS))), batch_at
        )
    )


def restore_raw_zone(
    records: DataFrame, raw_folder: str, rejects: ParquetTable
) -> None:
    """Write archived records as CSV files in a new folder. Records that cannot be written go to ``rejects``."""
    rejected_df = write_records(records, raw_folder)
    rejects.append(
        rejected_df.withColumns(
            {
                "file_id": F.col("file_id").cast("string"),
                "reason": F.lit("badly_quoted"),
            }
        )
    )
