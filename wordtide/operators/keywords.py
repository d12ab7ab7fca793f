"""Keyword extraction: tokenize text and remove stop words."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import split_list, word_runs, words
from wordtide.operators.joins import Lookup
from wordtide.schema import TEXT_FIELDS
from wordtide.settings import MAX_INLINE_STOP_WORDS

# Words never contain ASCII punctuation or spaces, so entries that do can be skipped and the rest need no SQL escaping.
_POSSIBLE_WORD = re.compile(r"[\w\x80-\U0010ffff]+")


@dataclass(frozen=True)
class StopWords:
    """Words to exclude from all counts. Matching is exact: case-sensitive and without trimming.

    A short list is stored in ``entries`` and inlined in the plan as a hash-set check; a long one uses a lookup ``table``.
    """

    entries: frozenset[str] = frozenset()
    table: Lookup | None = None

    @classmethod
    def of(cls, entries: Iterable[str | None]) -> Self:
        """Create a stop word set from ``entries``, ignoring nulls."""
        return cls(frozenset(filter(None, entries)))

    @classmethod
    def parse(cls, *lists: str | None) -> Self:
        """Merge comma-separated lists, ignoring any that are unset."""
        return cls.of(",".join(filter(None, lists)).split(","))

    @classmethod
    def for_language(cls, language: str = "english") -> Self:
        """Load Spark's default stop words for ``language``. Requires an active SparkSession."""
        return cls.of(StopWordsRemover.loadDefaultStopWords(language))

    @classmethod
    def from_lists(cls, stop_lists: DataFrame) -> Self:
        """Merge the comma-separated lists in the ``entries`` column of a table of any size."""
        entries_df = stop_lists.select(F.explode(split_list("entries")).alias("word"))
        limit = MAX_INLINE_STOP_WORDS.get(stop_lists.sparkSession)
        head = entries_df.take(limit + 1)
        if len(head) > limit:
            return cls(table=Lookup(entries_df.distinct()))
        return cls.of(row.word for row in head)

    def drop_rows(self, df: DataFrame, column: str = "word") -> DataFrame:
        """Remove rows where the single word in ``column`` is a stop word."""
        if self.table is None:
            return df.filter(
                f"`{column}` IS NULL OR `{column}` NOT IN ({self._sql_list()})"
            )
        return self.table.join(df, [column], "left_anti", word=column).select(
            df.columns
        )

    def drop_elements(self, df: DataFrame, column: str, id_col: str) -> DataFrame:
        """Remove stop words from each array in ``column``, preserving order. ``id_col`` must be unique."""
        if self.table is None:
            return df.withColumn(
                column,
                F.expr(f"filter(`{column}`, w -> w NOT IN ({self._sql_list()}))"),
            )
        keywords = self.drop_rows(
            df.select(id_col, F.posexplode(column).alias("place", "word"))
        )
        ordered_words = F.array_sort(F.collect_list(F.struct("place", "word")))["word"]
        joined = df.drop(column).join(
            keywords.groupBy(id_col).agg(ordered_words.alias(column)), id_col, "left"
        )
        return joined.withColumn(column, F.coalesce(column, F.array())).select(
            df.columns
        )

    def _sql_list(self) -> str:
        return ", ".join(
            f"'{entry}'"
            for entry in ["", *sorted(filter(_POSSIBLE_WORD.fullmatch, self.entries))]
        )


def explode_keywords(
    posts: DataFrame,
    stop_words: StopWords,
    *keep: Column | str,
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per keyword occurrence, with the ``keep`` columns and the keyword as ``word``.

    ``tokens`` is the array of words to explode, and defaults to the words in the title and body.
    """
    tokens = word_runs(*TEXT_FIELDS) if tokens is None else tokens
    # Select before exploding so the ``keep`` expressions are evaluated once per post, not once per word. Use
    # explode_outer because Spark adds an array size filter before a plain explode, which would tokenize again.
    exploded = posts.select(*keep, tokens.alias("word")).withColumn(
        "word", F.explode_outer("word")
    )
    return stop_words.drop_rows(exploded.filter(F.col("word") != ""))


def count_keywords(
    posts: DataFrame,
    stop_words: StopWords,
    *keys: Column | str,
    tokens: Column | None = None,
) -> DataFrame:
    """Return the occurrence ``count`` of each ``word``, grouped by ``keys``."""
    occurrences = explode_keywords(posts, stop_words, *keys, tokens=tokens)
    return occurrences.groupBy(occurrences.columns).count()


def count_keywords_and_posts(
    posts: DataFrame, stop_words: StopWords, *keys: Column | str
) -> DataFrame:
    """Like ``count_keywords``, but also count the ``posts`` (input rows) that contain each word.

    Each post's distinct words are prepended to its full word list, so one aggregation computes both counts without
    shuffling a row per post and word.
    """
    tokenized = posts.select(*keys, words(*TEXT_FIELDS).alias("_words"))
    key_cols = tokenized.columns[:-1]
    combined = tokenized.withColumn("_distinct", F.array_distinct("_words")).select(
        *key_cols,
        F.size("_distinct").alias("_distinct"),
        F.concat("_distinct", "_words").alias("_words"),
    )
    mentions = combined.select(
        *key_cols, "_distinct", F.posexplode_outer("_words").alias("_place", "word")
    )
    is_occurrence = F.col("_place") >= F.col("_distinct")
    return (
        stop_words.drop_rows(mentions.filter(F.col("word").isNotNull()))
        .groupBy(*key_cols, "word")
        .agg(
            F.count_if(is_occurrence).alias("count"),
            F.count_if(~is_occurrence).alias("posts"),
        )
    )


def distinct_words(*texts: Column | str) -> Column:
    """Return the distinct words in ``texts``. Pass as ``tokens`` to count each keyword once per post."""
    return F.array_distinct(words(*texts))


def extract_keyword_lists(
    posts: DataFrame, stop_words: StopWords, *keep: Column | str
) -> DataFrame:
    """Return one row per ``post_id`` with its ``keywords`` in text order, title first."""
    tokenized = posts.select("post_id", *keep, words(*TEXT_FIELDS).alias("keywords"))
    return stop_words.drop_elements(tokenized, "keywords", "post_id")
