"""The CSV snapshot of the latest run, which the consumer writes to the raw zone."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordtide.operators.posts import conform_to_schema, stringify
from wordtide.schema import POST_SCHEMA
from wordtide.sources.catalog import CrawledTable
from wordtide.storage import exists, get_existing_paths

# Standard CSV. Spark's defaults would escape quotes with a backslash, drop NULs and trim surrounding whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer with a header and LF line endings that writes null and ``''`` as empty fields."""
    return stringify(df).write.format("csv").options(emptyValue="", **CSV_OPTIONS)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType = POST_SCHEMA,
    multi_line: bool = True,
) -> DataFrame:
    """Recursively read ``csv_writer`` output from ``path``. Empty fields become ``''`` for strings and null otherwise.

    A header that does not match ``schema`` raises an error instead of mapping columns by position. If no field
    contains a line break, disable ``multi_line`` so that files can be split across tasks.
    """
    reader = spark.read.schema(schema).options(
        multiLine=multi_line, enforceSchema=False, **CSV_OPTIONS
    )
    return conform_to_schema(
        reader.csv(get_existing_paths(spark, path), recursiveFileLookup=True), schema
    )


@dataclass(frozen=True)
class Snapshot:
    """The posts of a single run, stored in ``<folder>/snapshot/run=<label>/delivery=<number>``."""

    spark: SparkSession
    folder: str
    multi_line: bool = True

    @property
    def path(self) -> str:
        return f"{self.folder}/snapshot"

    def replace(self, posts: DataFrame, run_label: str, delivery: int = 0) -> None:
        """Overwrite the entire snapshot with ``posts``."""
        self._write(posts, run_label, delivery, "static")

    def deliver(self, posts: DataFrame, run_label: str, delivery: int) -> None:
        """Write one delivery of a run. The first replaces the previous run; a retry overwrites its own partition."""
        run_exists = exists(self.spark, f"{self.path}/run={run_label}")
        self._write(posts, run_label, delivery, "dynamic" if run_exists else "static")

    def read(self) -> DataFrame:
        return read_csv(self.spark, self.path, multi_line=self.multi_line)

    def read_delivery(self, run_label: str, delivery: int) -> DataFrame:
        return read_csv(
            self.spark,
            f"{self.path}/run={run_label}/delivery={delivery}",
            multi_line=self.multi_line,
        )

    def register(self, table: str) -> None:
        """Register the snapshot files as the external table ``table``. All-null columns are typed as strings."""
        counts = self.read().agg(*map(F.count, POST_SCHEMA.names)).first()
        types = (
            field.dataType.simpleString() if counts[i] else "string"
            for i, field in enumerate(POST_SCHEMA)
        )
        options = CSV_OPTIONS | {
            "multiLine": str(self.multi_line),
            "recursiveFileLookup": "true",
        }
        CrawledTable(self.spark, table, "csv", options).follow(
            list(zip(POST_SCHEMA.names, types, strict=True)), self.path
        )

    def _write(
        self, posts: DataFrame, run_label: str, delivery: int, overwrite_mode: str
    ) -> None:
        output_df = conform_to_schema(posts).withColumns(
            {"run": F.lit(run_label), "delivery": F.lit(delivery)}
        )
        writer = (
            csv_writer(output_df)
            .partitionBy("run", "delivery")
            .option("partitionOverwriteMode", overwrite_mode)
        )
        writer.mode("overwrite").save(self.path)
