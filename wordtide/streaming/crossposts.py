"""Crosspost detection: link each post to the earliest post with the same title in another community."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordtide.functions.clock import HOUR, creation_day, valid_epoch_or_null, utc_day
from wordtide.functions.text import title_key
from wordtide.operators.joins import lookup_join
from wordtide.operators.ordered import (
    AssociativeAggregate,
    OrderedGroups,
    as_of_join,
    max_of,
)
from wordtide.operators.ranking import first_per_group
from wordtide.sources.history import DailyTable
from wordtide.storage import materialize
from wordtide.streaming.job import StreamJob

# Columns of a title observation, which are also the sort key for ranking candidate sources.
_OBSERVATION_COLUMNS = ("created_utc", "post_id", "community")
_SEGMENT_SCHEMA = "struct<post_id bigint, community string>"


class Crossposts(StreamJob):
    """Links each fetched post to a ``source_post_id`` created in another community at most ``reach`` seconds earlier.

    Each micro-batch is matched together with stored observations of the same titles at nearby times, so a source
    that arrives after its crosspost is still found. Observations and links are partitioned by day, and a micro-batch
    reads only nearby partitions. Titles used by only one post on those days are stored but excluded from matching.
    """

    def __init__(self, spark: SparkSession, folder: str, reach: int = 6 * HOUR):
        super().__init__(spark, folder)
        self.reach = reach
        observation_schema = StructType.fromDDL(
            "title_key string, created_utc double, post_id bigint, community string"
        )
        link_schema = StructType.fromDDL(
            "post_id bigint, source_post_id bigint, delay_seconds double"
        )
        self.sightings = DailyTable(spark, f"{folder}/sightings", observation_schema)
        self.links = DailyTable(spark, f"{folder}/links", link_schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            title_key("title").alias("title_key"),
            valid_epoch_or_null(F.col("created_utc")).alias("created_utc"),
            "post_id",
            F.lower("community").alias("community"),
            creation_day(F.col("created_utc")).alias("day"),
        ).dropna()

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_observations = materialize(batch.distinct())
        self.sightings.add(new_observations)
        min_day, max_day = (
            utc_day(F.timestamp_seconds(F.floor("created_utc") + sign * self.reach))
            for sign in (-1, 1)
        )
        # Titles are prefiltered by hash but matched by text, so a hash collision only adds a few extra candidates.
        title_hash = F.xxhash64("title_key").alias("title_hash")
        lookup_keys = new_observations.select(
            title_hash, F.explode(F.sequence(min_day, max_day)).alias("day")
        )
        observations = self.sightings.read(lookup_keys).select("*", title_hash)
        filtered = lookup_join(
            observations,
            _find_shared_titles(lookup_keys, observations),
            lookup_keys.columns,
            "left_semi",
        )
        candidates = materialize(filtered.drop("title_hash"))

        post_days = candidates.groupBy("post_id").agg(F.min("day").alias("day"))
        links = materialize(
            find_source_posts(candidates.drop("day"), self.reach).join(
                post_days, "post_id"
            )
        )
        self.links.add(links.join(self.links.read(links), links.columns, "left_anti"))

    def result(self) -> DataFrame:
        """Return the earliest source found so far for each crosspost, and the ``delay_seconds`` between them."""
        return _best(self.links.read().drop("day"))


def find_source_posts(observations: DataFrame, reach: int) -> DataFrame:
    """Find each post's earliest same-title post in another community within the preceding ``reach`` seconds.

    This avoids a pairwise self-join, however common a title is. Scanning from the start of the lookback window to
    the source skips a segment of rows that share the observation's post or community. That segment is empty, all
    from the community, all from the post, or mixed. Each observation is therefore keyed by the segments that end
    immediately before it, and a single as-of join looks up all four cases.
    """
    with_previous = materialize(_with_previous_observations(observations))
    created, post_id, community = map(F.col, _OBSERVATION_COLUMNS)
    prev_post_id = F.col("previous.post_id")
    prev_community = F.col("previous.community")

    preceding_segments = _explode_segments(
        (None, None),
        (None, prev_community),
        (prev_post_id, None),
        (prev_post_id, F.col("before_post_id.community")),
        (F.col("before_community.post_id"), prev_community),
    )
    is_in_segment = F.equal_null("stretch.post_id", post_id) | F.equal_null(
        "stretch.community", community
    )
    sources = with_previous.select(
        "title_key", *_OBSERVATION_COLUMNS, preceding_segments
    ).filter(~is_in_segment)

    skip_segments = _explode_segments(
        (None, None), (None, community), (post_id, None), (post_id, community)
    )
    candidates = with_previous.filter(
        F.col("previous.created_utc") >= created - reach
    ).select("title_key", *_OBSERVATION_COLUMNS, skip_segments)

    matched = as_of_join(
        candidates,
        sources,
        ["title_key", "stretch"],
        created - reach,
        "created_utc",
        forward=True,
    )
    source = F.col("match")
    delay = created - source["created_utc"]
    links = matched.filter(
        (delay > 0)
        & (source["post_id"] != post_id)
        & (source["community"] != community)
    )
    return _best(
        links.select(
            "post_id",
            source["post_id"].alias("source_post_id"),
            delay.alias("delay_seconds"),
        )
    )


def _find_shared_titles(lookup_keys: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the distinct (``title_hash``, ``day``) lookup keys whose title has multiple posts in ``observations``."""
    titles = observations.groupBy("title_hash").agg(
        (F.min("post_id") < F.max("post_id")).alias("is_shared")
    )
    # Aggregate instead of joining to avoid skew: rows of a common title are combined map-side before the shuffle.
    return (
        lookup_keys.unionByName(titles.filter("is_shared"), allowMissingColumns=True)
        .groupBy("title_hash")
        .agg(
            F.bool_or("is_shared").alias("is_shared"),
            F.collect_set("day").alias("days"),
        )
        .filter("is_shared")
        .select("title_hash", F.explode("days").alias("day"))
    )


def _with_previous_observations(observations: DataFrame) -> DataFrame:
    """Add each title's ``previous`` observation, and the last ones before its post ID and its community changed."""

    def last_before_change(field: str) -> AssociativeAggregate:
        return max_of(
            F.when(F.col("previous")[field] != F.col(field), F.col("previous"))
        )

    return (
        OrderedGroups.cut(observations, ["title_key"], _OBSERVATION_COLUMNS)
        .with_preceding(previous=max_of(F.struct(*_OBSERVATION_COLUMNS)))
        .with_preceding(
            before_post_id=last_before_change("post_id"),
            before_community=last_before_change("community"),
        )
        .rows
    )


def _explode_segments(*keys: tuple[Column | None, Column | None]) -> Column:
    """Explode (post ID, community) segment keys into the ``stretch`` column, with one row per distinct key."""
    segments = F.array(
        *(
            F.struct(F.lit(post_id), F.lit(community)).cast(_SEGMENT_SCHEMA)
            for post_id, community in keys
        )
    )
    return F.explode(F.array_distinct(segments)).alias("stretch")


def _best(links: DataFrame) -> DataFrame:
    return first_per_group(
        links, ["post_id"], [F.desc("delay_seconds"), "source_post_id"]
    )
