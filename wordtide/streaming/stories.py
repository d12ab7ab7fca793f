"""Cluster posts into stories and track the stories across days.

A *thread* is a cluster of keywords that frequently co-occur in one day's posts. Each post is assigned to the thread
that matches the most of its keywords. A *story* is a chain of threads on consecutive days, where adjacent threads are
mutual best matches by shared keyword count. A best match that is not mutual indicates a split or a merge.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordtide.functions.clock import creation_day, utc_day
from wordtide.operators.graph import connected_components
from wordtide.operators.joins import Lookup, lookup_join
from wordtide.operators.keywords import StopWords, distinct_words, explode_keywords
from wordtide.operators.messages import decode_valid_posts
from wordtide.operators.ranking import first_per_group, top_per_group
from wordtide.schema import POST_KEY_FIELDS, TEXT_FIELDS
from wordtide.sources.history import DailyTable
from wordtide.storage import materialize, stored, temporary_tables
from wordtide.streaming.job import StreamJob

_KEYWORDS_IN_LABEL = 5
# Fraction of its required co-occurrences that a keyword pair must reach in the prefix filter to get a full count.
_MIN_DISPLAY_SHARE = 0.25


def messages_to_posts(messages: DataFrame) -> DataFrame:
    """Decode messages into ``StoryTracker`` input. ``day`` is the creation date, falling back to the arrival date."""
    day = F.coalesce(creation_day(F.col("created_utc")), utc_day("arrived_at"))
    return decode_valid_posts(messages).select(
        F.xxhash64(*POST_KEY_FIELDS).alias("post_id"), day.alias("day"), *TEXT_FIELDS
    )


class StoryTracker(StreamJob):
    """Streaming job that computes daily threads from rows of ``post_id``, ``day``, title and body.

    Two keywords are linked if they co-occur in at least ``min_posts`` posts on a day and the Jaccard similarity of
    their post sets is at least ``min_overlap``. A thread also needs at least ``min_posts`` posts assigned to it.

    Each micro-batch reads and reclusters only the days it contains. Duplicates of a post count once, with the union
    of their keywords, so the result is independent of batch boundaries and arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_words: StopWords,
        min_posts: int = 3,
        min_overlap: float = 0.4,
    ):
        super().__init__(spark, folder)
        self.stop_words = stop_words
        self.min_posts = min_posts
        self.min_overlap = min_overlap
        self._mentions = DailyTable(
            spark,
            f"{folder}/mentions",
            StructType.fromDDL("post_id bigint, word string"),
        )
        threads_ddl = (
            "word string, thread string, holders bigint, posts bigint, version bigint"
        )
        self._threads = DailyTable(
            spark, f"{folder}/threads", StructType.fromDDL(threads_ddl)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return explode_keywords(
            stream,
            self.stop_words,
            "day",
            "post_id",
            tokens=distinct_words(*TEXT_FIELDS),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(self.spark):
            batch = stored(batch)
            self._mentions.add(batch)
            days = batch.select("day").distinct()
            threads = self._find_threads(stored(self._mentions.read(days)))
            # A marker row with a null word records the day's new version, even if no threads remain.
            with_markers = threads.unionByName(days, allowMissingColumns=True)
            self._threads.add(with_markers.withColumn("version", F.lit(batch_id)))

    def result(self) -> DataFrame:
        """Return one row per story and day, with its post count (``posts``) and top ``keywords``.

        ``origin`` is ``birth``, ``split`` (from ``split_from``) or ``continued``. ``fate`` is ``continues``, ``merge``
        (into ``merged_into``), ``end``, or ``open`` on the latest day seen.
        """
        threads = self._current_threads()
        top_keywords = top_per_group(
            threads, ["thread"], [F.desc("holders"), "word"], _KEYWORDS_IN_LABEL
        )
        label = F.array_join(
            F.array_sort(F.collect_list(F.struct("rank", "word")))["word"], " "
        )
        last_day = self._threads.read().agg(F.max("day")).scalar()
        is_open = (F.col("fate") == "end") & (F.col("day") == last_day)
        return (
            link_threads_into_stories(threads)
            .join(
                top_keywords.groupBy("thread", "posts").agg(label.alias("keywords")),
                "thread",
            )
            .withColumn("fate", F.when(is_open, "open").otherwise(F.col("fate")))
            .select(
                "story_id",
                "day",
                "posts",
                "keywords",
                "origin",
                "split_from",
                "fate",
                "merged_into",
            )
        )

    def posts(self) -> DataFrame:
        """Return the ``post_id``, ``day`` and ``story_id`` of each post assigned to a story."""
        threads = self._current_threads()
        stories = link_threads_into_stories(threads).select("thread", "story_id")
        return lookup_join(
            _members(self._mentions.read(), threads), stories, ["thread"]
        ).drop("thread")

    def _find_threads(self, mentions: DataFrame) -> DataFrame:
        """Cluster keywords into threads for all days at once, treating each ``<day>:<word>`` as a separate node."""
        counts = mentions.groupBy("day", "word").agg(F.count("*").alias("holders"))
        eligible = counts.filter(F.col("holders") >= self.min_posts)
        # Count pairs by numeric node ID, since IDs take far less space than names.
        nodes = Lookup(eligible.withColumn("node", F.monotonically_increasing_id()))
        frequent = stored(
            nodes.join(mentions, ["day", "word"]).select(
                "day", "post_id", "node", "holders"
            )
        )
        components = connected_components(stored(self._links(frequent)))
        linked = materialize(components.join(nodes.table, "node"))
        names = linked.groupBy("component").agg(
            F.min(F.concat_ws(":", "day", "word")).alias("thread")
        )
        threads = materialize(
            lookup_join(linked, names, ["component"]).select(
                "day", "word", "thread", "holders"
            )
        )
        post_counts = (
            _members(mentions, threads)
            .groupBy("thread")
            .agg(F.count("*").alias("posts"))
        )
        return lookup_join(
            threads, post_counts.filter(F.col("posts") >= self.min_posts), ["thread"]
        )

    def _links(self, mentions: DataFrame) -> DataFrame:
        """Return all linked keyword pairs, using a set similarity join with prefix filtering.

        Each keyword's posts are sorted in the same order. If two keywords must share n posts, their first k shared
        posts cannot be among the last n - k of either, so pairs are generated only from the remaining prefixes. Long
        posts sort last, where they generate few pairs. A pair that co-occurs at least k times in the prefixes is a
        candidate and is verified against all posts. Since k is a fixed fraction of n, verification costs at most a
        constant multiple of pair generation, and is skipped for frequent words that co-occur only incidentally.
        """

        def suffix_length(required: Column) -> Column:
            return F.floor((1 - _MIN_DISPLAY_SHARE) * required)

        def min_shared(lower_bound: Column) -> Column:
            return F.greatest(F.ceil(lower_bound - 1e-6), F.lit(self.min_posts))

        doc_freq = F.col("holders")
        other_doc_freq = F.col("other_holders")
        threshold = self.min_overlap
        with_length = mentions.withColumn(
            "length", F.count("*").over(Window.partitionBy("day", "post_id"))
        )
        position = F.row_number().over(
            Window.partitionBy("node").orderBy("length", "post_id")
        )
        ranked = with_length.select(
            *mentions.columns, (doc_freq - position).alias("later")
        )
        prefixes = stored(
            ranked.filter(
                F.col("later") >= suffix_length(min_shared(threshold * doc_freq))
            )
        )
        # The rarer keyword of a pair must share a larger fraction of its posts, so its prefix can be shorter.
        rarer = prefixes.filter(
            F.col("later")
            >= suffix_length(min_shared(2 * threshold / (1 + threshold) * doc_freq))
        )
        others = prefixes.withColumnsRenamed(
            {"node": "other", "holders": "other_holders", "later": "other_later"}
        )
        is_ordered = F.expr(
            "holders < other_holders OR holders = other_holders AND node < other"
        )
        required = min_shared(threshold / (1 + threshold) * (doc_freq + other_doc_freq))
        in_both_prefixes = F.least("later", "other_later") >= suffix_length(required)
        pairs = rarer.join(others.hint("merge"), ["day", "post_id"])
        prefix_pairs = pairs.filter(
            is_ordered & in_both_prefixes & (doc_freq >= threshold * other_doc_freq)
        )
        prefix_counts = prefix_pairs.groupBy(
            "node", "holders", "other", "other_holders"
        ).count()
        candidates = stored(
            prefix_counts.filter(
                F.col("count") >= required - suffix_length(required)
            ).drop("count")
        )

        other_mentions = mentions.select("post_id", F.col("node").alias("other"))
        posts_with_other = lookup_join(
            other_mentions, candidates.select("other").distinct(), ["other"]
        )
        posts_with_rarer = lookup_join(
            mentions.select("post_id", "node"), candidates, ["node"]
        )
        cooccurrences = posts_with_rarer.join(posts_with_other, ["post_id", "other"])
        n_shared = F.col("count")
        n_union = F.col("holders") + F.col("other_holders") - n_shared
        counts = cooccurrences.groupBy(candidates.columns).count()
        return counts.filter(
            (n_shared >= self.min_posts) & (n_shared >= self.min_overlap * n_union)
        ).select("node", "other")

    def _current_threads(self) -> DataFrame:
        history = materialize(self._threads.read())
        latest = history.groupBy("day").agg(F.max("version").alias("version"))
        return materialize(
            lookup_join(history.dropna(subset="word"), latest, ["day", "version"]).drop(
                "version"
            )
        )


def _members(mentions: DataFrame, threads: DataFrame) -> DataFrame:
    """Assign each post to the thread with the most matching keywords, requiring at least two matches."""
    matches = lookup_join(
        mentions, threads.select("day", "word", "thread"), ["day", "word"]
    )
    counts = (
        matches.groupBy("day", "post_id", "thread").count().filter(F.col("count") >= 2)
    )
    return first_per_group(
        counts, ["day", "post_id"], [F.desc("count"), "thread"]
    ).drop("count")


def link_threads_into_stories(threads: DataFrame) -> DataFrame:
    """Chain threads into stories, given one row per ``day``, ``word`` and ``thread``.

    Thread names must sort by day, because a story's ID is the name of its earliest thread.
    """
    previous_day = threads.select(
        F.date_add("day", 1).alias("day"), "word", F.col("thread").alias("earlier")
    )
    current_day = threads.select("day", "word", F.col("thread").alias("later"))
    overlaps = materialize(
        current_day.join(previous_day, ["day", "word"])
        .groupBy("earlier", "later")
        .count()
    )
    predecessors = first_per_group(overlaps, ["later"], [F.desc("count"), "earlier"])
    successors = first_per_group(overlaps, ["earlier"], [F.desc("count"), "later"])

    chains = connected_components(predecessors.intersect(successors)).select(
        F.col("node").alias("thread"), "component"
    )
    chained = threads.select("day", "thread").distinct().join(chains, "thread", "left")
    stories = Lookup(
        chained.select(
            "day", "thread", F.coalesce("component", "thread").alias("story_id")
        )
    )

    def get_linked_story_ids(
        links: DataFrame, thread_col: str, linked_col: str
    ) -> DataFrame:
        with_story_id = stories.join(links, [linked_col], thread=linked_col)
        return with_story_id.select(
            F.col(thread_col).alias("thread"), F.col("story_id").alias(linked_col)
        )

    prev_id = F.col("earlier")
    next_id = F.col("later")
    story_id = F.col("story_id")
    return (
        stories.table.join(
            get_linked_story_ids(predecessors, "later", "earlier"), "thread", "left"
        )
        .join(get_linked_story_ids(successors, "earlier", "later"), "thread", "left")
        .select(
            "story_id",
            "day",
            "thread",
            F.when(prev_id.isNull(), "birth")
            .when(prev_id == story_id, "continued")
            .otherwise("split")
            .alias("origin"),
            F.nullif(prev_id, story_id).alias("split_from"),
            F.when(next_id.isNull(), "end")
            .when(next_id == story_id, "continues")
            .otherwise("merge")
            .alias("fate"),
            F.nullif(next_id, story_id).alias("merged_into"),
        )
    )
