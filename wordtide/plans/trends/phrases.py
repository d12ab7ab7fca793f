"""Frequent phrases: bigrams and trigrams of adjacent keywords."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import utc_day
from wordtide.functions.text import word_runs
from wordtide.operators.keywords import StopWords
from wordtide.operators.ranking import by_count, top_per_group
from wordtide.schema import TEXT_FIELDS


def extract_phrases(
    posts: DataFrame, stop_words: StopWords, *keep_cols: str
) -> DataFrame:
    """Return one row per keyword bigram or trigram in a title or body, as ``phrase`` and ``phrase_length``.

    Stop words and tokens dropped for containing digits break a phrase; punctuation does not.
    """
    tokens = posts.select(
        *keep_cols, F.explode(F.array(*map(word_runs, TEXT_FIELDS))).alias("first")
    )
    second, third = (F.slice("first", start, F.size("first")) for start in (2, 3))
    ngrams = tokens.select(
        *keep_cols,
        F.inline(F.arrays_zip("first", second.alias("second"), third.alias("third"))),
    )
    for col_name in ("first", "second"):
        ngrams = stop_words.drop_rows(ngrams.filter(F.col(col_name) != ""), col_name)

    # Emit a bigram (null third word) for every pair, plus a trigram if a valid third word follows.
    null_word = F.lit(None).cast("string")
    third_words = F.when(F.col("third") != "", F.array(null_word, "third")).otherwise(
        F.array(null_word)
    )
    phrases = stop_words.drop_rows(
        ngrams.withColumn("third", F.explode(third_words)), "third"
    )
    return phrases.select(
        *keep_cols,
        F.when(F.col("third").isNull(), 2).otherwise(3).alias("phrase_length"),
        F.concat_ws(" ", "first", "second", "third").alias("phrase"),
    )


def rank_daily_phrases(
    history: DataFrame, stop_words: StopWords, k: int = 20
) -> DataFrame:
    """Return the ``k`` most frequent phrases per day and phrase length."""
    group_cols = ["batch_day", "phrase_length"]
    phrases = extract_phrases(
        history.withColumn("batch_day", utc_day("batch_at")), stop_words, "batch_day"
    )
    counts = phrases.groupBy(*group_cols, "phrase").count()
    return top_per_group(counts, group_cols, by_count("phrase"), k).select(
        *group_cols, "rank", "phrase", "count"
    )
