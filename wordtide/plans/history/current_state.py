"""Current post state and keyword totals, maintained incrementally by merging new fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.keywords import StopWords, count_keywords_and_posts
from wordtide.sources.versioned import VERSION, VersionedTable
from wordtide.storage import materialize

_STATE_COLUMNS = ("community", "title", "selftext", "score", "num_comments")


class CurrentPosts:
    """One row per post, taken from its latest fetch. Merges tolerate out-of-order and replayed fetches."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = """post_id bigint, community string, title string, selftext string, score bigint,
            num_comments bigint, first_fetched_at timestamp, last_fetched_at timestamp, action string"""
        self.table = VersionedTable(spark, folder, schema, key=["post_id"])

    def merge(self, fetches: DataFrame) -> None:
        """Upsert ``fetches``: insert new posts and update existing posts that have a newer fetch."""
        self.commit(self.changes(fetches))

    def changes(self, fetches: DataFrame) -> DataFrame:
        """Return the merged row for each post in ``fetches``, with its previous state in the ``stored`` struct."""
        incoming = fetches.groupBy("post_id").agg(
            F.max_by(F.struct(*_STATE_COLUMNS), "fetched_at").alias("fetched"),
            F.min("fetched_at").alias("first_new"),
            F.max("fetched_at").alias("last_new"),
        )
        existing = self.table.read(among=fetches.select("post_id").distinct()).select(
            "post_id",
            F.struct(*_STATE_COLUMNS).alias("stored"),
            "first_fetched_at",
            "last_fetched_at",
        )
        latest = F.when(
            F.col("last_fetched_at") >= F.col("last_new"), F.col("stored")
        ).otherwise(F.col("fetched"))
        return incoming.join(existing, "post_id", "left").select(
            "post_id",
            *(latest[name].alias(name) for name in _STATE_COLUMNS),
            F.least("first_fetched_at", "first_new").alias("first_fetched_at"),
            F.greatest("last_fetched_at", "last_new").alias("last_fetched_at"),
            F.when(F.col("stored").isNull(), "inserted")
            .otherwise("updated")
            .alias("action"),
            "stored",
        )

    def commit(self, changes: DataFrame) -> None:
        """Write the result of ``changes`` as the next table version."""
        self.table.write(changes.drop("stored"), self.table.latest_version() + 1)

    def read(self) -> DataFrame:
        """Return all posts with their ``action`` in the latest merge: ``inserted``, ``updated`` or ``kept``."""
        action = F.when(
            F.col(VERSION) == self.table.latest_version(), F.col("action")
        ).otherwise("kept")
        return self.table.read_with_version().withColumn("action", action).drop(VERSION)


class KeywordTotals:
    """Keyword counts over the current text of all posts, updated incrementally to match a full recomputation."""

    def __init__(self, spark: SparkSession, folder: str, stop_words: StopWords):
        schema = "word string, count bigint, posts bigint, previous_count bigint"
        self.totals = VersionedTable(spark, f"{folder}/totals", schema, key=["word"])
        self.posts = CurrentPosts(spark, f"{folder}/posts")
        self.stop_words = stop_words

    def merge(self, fetches: DataFrame) -> None:
        """Add keyword counts for new posts and replace the previous counts for edited posts.

        Posts are committed last. If a merge fails before that commit, its totals are never read and the
        next merge overwrites them.
        """
        version = self.posts.table.latest_version() + 1
        changes = materialize(self.posts.changes(fetches))
        deltas = materialize(self._deltas(changes))
        existing = self.totals.read(before=version, among=deltas.select("word"))
        merged = deltas.join(existing, "word", "left").select(
            "word",
            (F.zeroifnull("count") + F.col("more_count")).alias("count"),
            (F.zeroifnull("posts") + F.col("more_posts")).alias("posts"),
            F.zeroifnull("count").alias("previous_count"),
        )
        self.totals.rewrite(merged, version)
        self.posts.commit(changes)

    def read(self) -> DataFrame:
        """Return each keyword's ``count`` and ``posts``, and its ``previous_count`` before the latest merge."""
        version = self.posts.table.latest_version()
        previous_count = F.when(
            F.col(VERSION) == version, F.col("previous_count")
        ).otherwise(F.col("count"))
        # A row with a zero count is a tombstone for a deleted word.
        current = self.totals.read_with_version(before=version + 1).filter(
            F.col("count") > 0
        )
        return current.withColumn("previous_count", previous_count).drop(VERSION)

    def _deltas(self, changes: DataFrame) -> DataFrame:
        def with_sign(sign: int, title: str, body: str):
            return F.struct(
                F.lit(sign).alias("sign"),
                F.col(title).alias("title"),
                F.col(body).alias("text_content"),
            )

        unchanged = F.equal_null("title", "stored.title") & F.equal_null(
            "selftext", "stored.selftext"
        )
        texts = F.array(
            with_sign(1, "title", "selftext"),
            with_sign(-1, "stored.title", "stored.selftext"),
        )
        counts = count_keywords_and_posts(
            changes.filter(~unchanged).select(F.inline(texts)), self.stop_words, "sign"
        )
        return counts.groupBy("word").agg(
            F.sum(F.col("sign") * F.col("count")).alias("more_count"),
            F.sum(F.col("sign") * F.col("posts")).alias("more_posts"),
        )
