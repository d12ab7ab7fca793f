"""Read arbitrary CSV files as one row per record: ``file_id``, ``record_no`` and ``record_text``."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.csv_cells import (
    closes_record,
    continues_record,
    is_well_quoted,
    opens_record,
)
from wordtide.operators.joins import Lookup
from wordtide.operators.ordered import BLOCK, OrderedGroups, max_of, sum_of
from wordtide.operators.records import CsvFiles
from wordtide.settings import ROWS_PER_CHUNK
from wordtide.storage import materialize, stored

_RECORD_COLUMNS = ("file_id", "record_no", "record_text")


def read_records(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively read the CSV records of all files in ``paths``. ``file_id`` is the file's URI.

    ``record_no`` increases monotonically within a file and is 1 for the header. In the file's first split, it equals
    the line number on which the record starts.

    Files are read line by line, so large files can be split across tasks. A first pass detects files in which a line
    ends inside a quoted field. All other files are read without a shuffle.
    """
    lines = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias(BLOCK),
        F.col("value").alias("record_text"),
    )
    multiline_files = Lookup(
        lines.filter(opens_record(F.col("record_text"))).select("file_id").distinct()
    )
    numbered_df = _add_record_numbers(lines)
    records = numbered_df.select(*_RECORD_COLUMNS)
    if multiline_files.row_count:
        multiline_df = stored(
            multiline_files.join(numbered_df, ["file_id"], "left_semi")
        )
        unsplit = multiline_df.agg(F.max(BLOCK)).first()[0] == 0
        merged = _merge_multiline_records(
            OrderedGroups(
                multiline_df, ["file_id"], ["record_no"], single_block=unsplit
            )
        )
        records = multiline_files.join(records, ["file_id"], "left_anti").union(
            stored(merged)
        )
    return records.withColumn(
        "record_text", _strip_carriage_return(F.col("record_text"))
    )


def read_csv_files(spark: SparkSession, *paths: str) -> CsvFiles:
    """Read records with ``read_records`` and parse them into fields using each file's header."""
    records = read_records(spark, *paths)
    return CsvFiles.under(
        records.filter("record_no = 1").toDF("file_id", "header_no", "header"), records
    )


def write_records(records: DataFrame, output_dir: str) -> DataFrame:
    """Write records as CSV to ``<output_dir>/layout=<header hash>/piece=<number>`` and return the rejected records.

    Source files with the same header are combined into evenly sized output files that each repeat the header, which
    avoids both oversized files and many small ones. Records with malformed quoting are rejected because they would
    merge with adjacent records in the output. A header with malformed quoting is written as an empty line.
    """
    text = F.col("record_text")
    header = F.min_by(text, "record_no")
    files = Lookup(
        records.groupBy("file_id").agg(
            F.min("record_no").alias("header_no"),
            F.when(is_well_quoted(header), header).otherwise("").alias("header"),
            F.count("*").alias("size"),
        )
    )
    num_chunks = F.ceil(F.sum("size") / ROWS_PER_CHUNK.get(records.sparkSession)).alias(
        "pieces"
    )
    layouts = Lookup(
        files.table.groupBy("header")
        .agg(num_chunks)
        .withColumn("layout", F.md5("header"))
    )

    data_df = files.join(records, ["file_id"]).filter(
        F.col("record_no") != F.col("header_no")
    )
    data_lines = layouts.join(data_df.filter(is_well_quoted(text)), ["header"]).select(
        "layout",
        F.pmod(F.xxhash64("file_id", "record_no"), "pieces").alias("piece"),
        *records.columns,
    )
    chunk_ids = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece")
    header_lines = layouts.table.select(
        "layout", chunk_ids, F.col("header").alias("record_text")
    )
    (
        header_lines.unionByName(data_lines, allowMissingColumns=True)
        .repartition("layout", "piece")
        .sortWithinPartitions(
            "layout", "piece", F.asc_nulls_first("file_id"), "record_no"
        )
        .select("layout", "piece", "record_text")
        .write.partitionBy("layout", "piece")
        .text(output_dir, lineSep="\n")
    )
    return data_df.filter(~is_well_quoted(text)).select(records.columns)


def _add_record_numbers(lines: DataFrame) -> DataFrame:
    """Add ``record_no`` to each line. Relies on the file scan returning the lines of each split in order."""

    def number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, next_index = None, 0
        for batch in filter(len, batches):
            is_boundary = pc.or_(
                *(
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in ("file_id", BLOCK)
                )
            )
            split_starts = [
                0,
                *(np.flatnonzero(is_boundary.to_numpy(zero_copy_only=False)) + 1),
            ]
            record_numbers = []
            for start, size in zip(
                split_starts, np.diff([*split_starts, len(batch)]), strict=True
            ):
                previous_split = split
                split = (batch["file_id"][start].as_py(), batch[BLOCK][start].as_py())
                # Twice a split's byte offset exceeds the number of lines before it, so ranges never overlap.
                first_index = next_index if split == previous_split else 2 * split[1]
                next_index = first_index + size
                record_numbers.append(np.arange(first_index, next_index) + 1)
            yield batch.append_column(
                "record_no", pa.array(np.concatenate(record_numbers))
            )

    return lines.mapInArrow(
        number_lines,
        f"file_id string, {BLOCK} bigint, record_text string, record_no bigint",
    )


def _merge_multiline_records(lines: OrderedGroups) -> DataFrame:
    """Concatenate the lines of each multiline record. All other lines remain single-line records."""
    lines_and_spans = lines.blocks.unionByName(
        materialize(_find_multiline_spans(lines)), allowMissingColumns=True
    )
    ordered = replace(
        lines, blocks=lines_and_spans, order=["record_no", F.isnull("span")]
    )
    tagged_df = ordered.with_preceding(latest=max_of(F.col("span"))).rows.filter(
        F.isnull("span")
    )
    first_line = F.when(
        F.col("record_no") <= F.col("latest.last"), F.col("latest.first")
    ).otherwise(F.col("record_no"))
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("record_no", "record_text")))[
            "record_text"
        ],
        "\n",
    )
    return (
        tagged_df.groupBy("file_id", first_line.alias("first_line"))
        .agg(merged_text)
        .toDF(*_RECORD_COLUMNS)
    )


def _find_multiline_spans(lines: OrderedGroups) -> DataFrame:
    """Return the ``first`` and ``last`` line numbers of each multiline record, keyed by its first line.

    An opening line is paired with the next non-continuation line if that line closes the record. Otherwise it remains
    a single malformed record and does not affect later lines. Some lines, such as a lone quote, can either close or
    open a record; in a consecutive run of them, every second line is treated as closing.
    """
    text = F.col("record_text")
    boundaries_df = lines.blocks.filter(~continues_record(text)).select(
        "file_id",
        BLOCK,
        "record_no",
        opens_record(text).alias("opens"),
        closes_record(text).alias("closes"),
    )
    with_previous = replace(lines, blocks=boundaries_df).with_preceding(
        previous=max_of(F.struct("record_no", "opens", BLOCK)), place=sum_of(F.lit(1))
    )
    can_close = F.col("closes") & F.col("previous.opens").eqNullSafe(True)
    runs = with_previous.with_preceding(run=max_of(F.when(~can_close, F.col("place"))))
    span = F.struct(
        F.col("previous.record_no").alias("first"), F.col("record_no").alias("last")
    ).alias("span")
    closing_lines = runs.rows.filter(
        can_close & ((F.col("place") - F.col("run")) % 2 == 1)
    )
    return closing_lines.select(
        "file_id", f"previous.{BLOCK}", "previous.record_no", span
    )


def _strip_carriage_return(text: Column) -> Column:
    """Remove the trailing carriage return left by splitting CRLF-terminated lines on LF."""
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
