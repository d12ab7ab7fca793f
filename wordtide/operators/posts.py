"""Deduplication of fetched posts and conversion to the post schema."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from wordtide.functions.casts import format_decimal
from wordtide.functions.clock import as_utc
from wordtide.functions.text import or_empty, sanitize
from wordtide.operators.ranking import first_per_group
from wordtide.schema import FEED_FIELD_MAPPING, POST_SCHEMA, POST_FIELDS, TEXT_FIELDS


def rename_post_columns(submissions: DataFrame) -> DataFrame:
    """Rename feed columns to their post field names, leaving other columns unchanged."""
    return submissions.withColumnsRenamed(
        {source: target for target, source in FEED_FIELD_MAPPING.items()}
    )


def project_posts(submissions: DataFrame) -> DataFrame:
    """Rename feed columns and select only the ten post fields."""
    return rename_post_columns(submissions).select(*POST_FIELDS)


def normalize_submissions(submissions: DataFrame) -> DataFrame:
    """Prepare submissions for analysis by applying post field names and lowercasing ``community``."""
    return rename_post_columns(submissions).withColumn(
        "community", F.lower("community")
    )


def get_latest_posts(submissions: DataFrame) -> DataFrame:
    """Deduplicate by ``post_id``, keeping the latest fetch, and apply ``normalize_submissions``."""
    return normalize_submissions(
        first_per_group(submissions, ["post_id"], [F.desc("fetched_at")])
    )


def get_first_seen_posts(submissions: DataFrame) -> DataFrame:
    """Deduplicate by ``post_id``, keeping the earliest fetch, and apply ``normalize_submissions``."""
    return normalize_submissions(
        first_per_group(submissions, ["post_id"], [F.asc("fetched_at")])
    )


def conform_to_schema(df: DataFrame, schema: StructType = POST_SCHEMA) -> DataFrame:
    """Select only the columns in ``schema``, adding missing ones as null. Null strings become empty strings."""
    existing_columns = set(df.columns)

    def conform_column(field: StructField) -> Column:
        value = (
            F.col(field.name)
            if field.name in existing_columns
            else F.lit(None).cast(field.dataType)
        )
        return (or_empty(value) if field.dataType == StringType() else value).alias(
            field.name
        )

    return df.select(*map(conform_column, schema))


def sanitize_posts(posts: DataFrame) -> DataFrame:
    """Restrict the title and body to ASCII letters, digits and spaces."""
    return posts.withColumns({name: sanitize(name) for name in TEXT_FIELDS})


def with_batch_timestamp(posts: DataFrame, batch_at: datetime) -> DataFrame:
    """Return the post fields preceded by ``batch_at``, the start time of the run that writes them."""
    return posts.select(
        F.lit(as_utc(batch_at).isoformat()).cast("timestamp").alias("batch_at"),
        *POST_FIELDS
    )


def stringify(df: DataFrame) -> DataFrame:
    """Cast all columns to strings for CSV: booleans as ``true`` or ``false``, numbers without scientific notation."""

    def cast_to_string(field: StructField) -> Column:
        value = F.col(field.name)
        return (
            format_decimal(value)
            if field.dataType == DoubleType()
            else value.cast("string")
        ).alias(field.name)

    return df.select(*map(cast_to_string, df.schema))
