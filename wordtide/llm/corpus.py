"""Document input helpers. Operators accept any DataFrame with ``doc_id`` and ``text`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.operators.joins import Lookup
from wordtide.storage import stored


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit("")).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), sanitize_text())


class Corpus:
    """Documents with a unique key each, as required for comparing them with one another.

    Each input row is a document. ``rows`` holds its ``key``, ``doc_id``, sanitized ``text``, and all original columns
    in the ``row`` struct. Keys follow ``doc_id`` order, nulls last. If all ids are unique and non-null, they are used
    as the keys; otherwise surrogate keys are generated once and materialized.
    """

    def __init__(self, docs: DataFrame):
        df = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
        )
        invalid_ids = (
            df.groupBy("doc_id")
            .count()
            .filter(F.isnull("doc_id") | (F.col("count") > 1))
        )
        self._ids_are_keys = invalid_ids.count() == 0
        if self._ids_are_keys:
            df = df.withColumn("key", F.col("doc_id"))
        else:
            # Use the input partition id as the final tiebreaker so duplicate rows can be spread across tasks.
            sort_keys = (
                F.asc_nulls_last("doc_id"),
                F.xxhash64(sanitize_text("row.text")),
                "origin",
            )
            sorted_df = df.withColumn("origin", F.spark_partition_id()).orderBy(
                *sort_keys
            )
            df = stored(sorted_df.withColumn("key", F.monotonically_increasing_id()))
        self.rows = df.select("key", "doc_id", sanitize_text("row.text"), "row")

    @property
    def texts(self) -> DataFrame:
        return self.rows.select("key", "text")

    def with_ids(self, table: DataFrame, **key_columns: str) -> DataFrame:
        """For each ``name="column"``, look up the ``doc_id`` for the key in ``column`` and add it as ``name``."""
        for id_col, key_col in key_columns.items():
            if self._ids_are_keys:
                table = table.withColumn(id_col, F.col(key_col))
            else:
                ids_df = self.rows.select(
                    F.col("key").alias(key_col), F.col("doc_id").alias(id_col)
                )
                table = table.join(ids_df, key_col, "left")
        return table


class DocumentResults:
    """Results to join back to the documents, with at most one row per ``key``. Materialized and sized eagerly.

    Results are much smaller than the text. As long as they fit the broadcast threshold, the text is not shuffled.
    """

    def __init__(self, table: DataFrame):
        self._lookup = Lookup(table, salted=False)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        return self._lookup.join(df, ["key"], how)


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``. Nulls are dropped, and conflicting labels resolve to true."""
    valid_df = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("boolean")
    ).dropna()
    return valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))
