"""Version history of post bodies (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.ordered import OrderedGroups, max_of, sum_of
from wordtide.operators.ranking import first_per_group


def build_body_versions(submissions: DataFrame) -> DataFrame:
    """Collapse consecutive fetches with the same body into one version, valid from its first fetch to the next's.

    Ordering and change detection run on digests of the body, so the full text is shuffled only once.
    """
    fetches = submissions.select(
        "post_id", "fetched_at", F.unhex(F.sha2("selftext", 256)).alias("digest")
    ).distinct()
    is_new_version = F.col("previous").isNull() | ~F.equal_null(
        "digest", "previous.digest"
    )
    versioned_fetches = (
        OrderedGroups.cut(fetches, ["post_id"], ["fetched_at"])
        .with_preceding(previous=max_of(F.struct("fetched_at", "digest")))
        .with_preceding(earlier_starts=sum_of(is_new_version.cast("int")))
        .rows.withColumn(
            "own_version", F.col("earlier_starts") + is_new_version.cast("int")
        )
    )
    # A version's first fetch is also assigned to the previous version to set that version's valid_to.
    is_own_version = F.col("version_no") == F.col("own_version")
    intervals = (
        versioned_fetches.withColumn(
            "version_no", F.explode(F.sequence("earlier_starts", "own_version"))
        )
        .filter(F.col("version_no") > 0)
        .groupBy("post_id", "version_no")
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.max(F.when(~is_own_version, F.col("fetched_at"))).alias("valid_to"),
            F.count_if(is_own_version).alias("fetches"),
        )
    )
    bodies = submissions.select(
        "post_id", F.col("fetched_at").alias("valid_from"), "selftext"
    )
    join_keys = ["post_id", "valid_from"]
    return intervals.join(
        first_per_group(bodies, join_keys, join_keys), join_keys
    ).select(
        "post_id",
        F.col("version_no").cast("int"),
        "selftext",
        "valid_from",
        "valid_to",
        "fetches",
    )
