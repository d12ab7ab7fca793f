"""Time-based train/test split, so that models are evaluated on posts newer than their training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import DAY, add_seconds
from wordtide.operators.periods import get_max_timestamp

HOLDOUT_SECONDS = 2 * DAY


def with_holdout(
    posts: DataFrame, submissions: DataFrame, holdout_seconds: int = HOLDOUT_SECONDS
) -> DataFrame:
    """Add a ``held_out`` flag for posts first fetched less than ``holdout_seconds`` before the latest fetch."""
    cutoff = add_seconds(get_max_timestamp(submissions, "fetched_at"), -holdout_seconds)
    return posts.join(
        submissions.groupBy("post_id").agg(
            (F.min("fetched_at") > cutoff).alias("held_out")
        ),
        "post_id",
    )
