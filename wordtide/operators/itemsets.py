"""Frequent itemset mining over the words in posts, using Apriori.

An itemset can be frequent only if its subsets are, so each level is pruned by the previous one. Candidates are
generated within each post, never across posts that share a word, and identical word lists are expanded only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.operators.joins import Lookup
from wordtide.settings import ROWS_PER_CHUNK


class FrequentItemsets:
    """Words, pairs and triples that occur in at least ``min_posts`` posts.

    ``mentions`` has one row per ``post_id`` and distinct ``word``, and is read twice. Words within an itemset are in
    ascending order.
    """

    def __init__(self, mentions: DataFrame, min_posts: int):
        self._mentions = mentions
        self._min_posts = min_posts
        self.words = Lookup(
            self._frequent(mentions.withColumn("posts", F.lit(1)), "word")
        )

    def pairs(self) -> DataFrame:
        """Return frequent pairs as ``word_a``, ``word_b`` and their support count, ``posts``."""
        candidates = self._first_words().select(
            "word_a", F.explode("later").alias("word_b"), "posts"
        )
        return self._frequent(candidates, "word_a", "word_b")

    def pairs_with_margins(self) -> DataFrame:
        """Return ``pairs`` with each word's marginal post count, ``posts_a`` and ``posts_b``."""
        with_a = self.words.join(
            self.pairs(), ["word_a"], word="word_a", posts="posts_a"
        )
        with_both = self.words.join(with_a, ["word_b"], word="word_b", posts="posts_b")
        return with_both.select("word_a", "word_b", "posts", "posts_a", "posts_b")

    def close_pairs(self, min_jaccard: float) -> DataFrame:
        """Return the ``pairs`` whose words' post sets have a Jaccard similarity of at least ``min_jaccard``."""
        union_size = F.col("posts_a") + F.col("posts_b") - F.col("posts")
        return (
            self.pairs_with_margins()
            .filter(F.col("posts") / union_size >= min_jaccard)
            .drop("posts_a", "posts_b")
        )

    def triples(self, pairs: Lookup) -> DataFrame:
        """Extend the frequent ``pairs`` to frequent triples: ``word_a``, ``word_b``, ``word_c`` and ``posts``."""
        prefixes = self._first_words().select(
            "*", F.posexplode("later").alias("place", "word_b")
        )
        candidates = pairs.join(prefixes, ["word_a", "word_b"], "left_semi").select(
            "word_a",
            "word_b",
            F.explode(_slice_after("later", "place")).alias("word_c"),
            "posts",
        )
        for word_col in ("word_a", "word_b"):
            candidates = pairs.join(
                candidates,
                [word_col, "word_c"],
                "left_semi",
                word_b="word_c",
                word_a=word_col,
            )
        return self._frequent(candidates, "word_a", "word_b", "word_c")

    def _first_words(self) -> DataFrame:
        """Explode each distinct frequent-word list into ``word_a``, its suffix ``later`` and the ``posts`` count."""
        baskets = (
            self.words.join(self._mentions, ["word"], "left_semi")
            .groupBy("post_id")
            .agg(F.sort_array(F.collect_list("word")).alias("words"))
            .filter(F.size("words") >= 2)
        )
        # Split candidate generation for very long lists across tasks by the position of the first word.
        num_chunks = F.ceil(
            F.pow(F.size("words"), 2) / 2 / ROWS_PER_CHUNK.get(baskets.sparkSession)
        )
        return (
            baskets.withColumn("piece", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
            .groupBy("words", "piece")
            .agg(F.count("*").alias("posts"))
            .select("*", F.posexplode("words").alias("place", "word_a"))
            .filter(F.col("place") % num_chunks == F.col("piece"))
            .select("word_a", _slice_after("words", "place").alias("later"), "posts")
        )

    def _frequent(self, candidates: DataFrame, *word_cols: str) -> DataFrame:
        return (
            candidates.groupBy(*word_cols)
            .agg(F.sum("posts").alias("posts"))
            .filter(F.col("posts") >= self._min_posts)
        )


def _slice_after(array_col: str, position_col: str) -> Column:
    return F.slice(array_col, F.col(position_col) + 2, F.size(array_col))
