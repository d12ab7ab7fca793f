"""Removal of withdrawn posts from the history, including copies stored by earlier polls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import or_empty
from wordtide.operators.joins import lookup_join

# Placeholder body of a withdrawn post, in raw and sanitized form.
WITHDRAWN_BODIES = ("[withdrawn]", "withdrawn")


def remove_withdrawn_posts(
    history: DataFrame, markers: Sequence[str] = WITHDRAWN_BODIES
) -> DataFrame:
    """Drop every row of a post if its body equals one of ``markers`` in any row.

    Posts are keyed on ``created_utc`` and the ASCII letters and digits of the title, so sanitized and
    unsanitized copies match. The comparison is null-safe and treats NaNs as equal.
    """
    post_key = F.struct(
        F.regexp_replace(or_empty("title"), "[^a-zA-Z0-9]+", "").alias("title"),
        "created_utc",
    )
    keyed_df = history.withColumn("_post", post_key)
    withdrawn_keys = (
        keyed_df.filter(F.col("text_content").isin(*markers)).select("_post").distinct()
    )
    return lookup_join(keyed_df, withdrawn_keys, ["_post"], "left_anti").select(
        history.columns
    )


def copy_without_withdrawn(
    history: DataFrame, folder: str, markers: Sequence[str] = WITHDRAWN_BODIES
) -> DataFrame:
    """Write the filtered history to a new folder and read it back. Deleting the original is left to its owner."""
    remove_withdrawn_posts(history, markers).write.parquet(folder)
    return history.sparkSession.read.schema(history.schema).parquet(folder)
