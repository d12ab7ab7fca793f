"""Diagnostics for text cleaning, tokenization and stop word removal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions import text
from wordtide.operators.joins import Lookup
from wordtide.operators.keywords import StopWords, explode_keywords
from wordtide.schema import TEXT_FIELDS


def apply_cleaning_steps(posts: DataFrame) -> DataFrame:
    """Apply each cleaning step to the post body independently, and all four in sequence as ``sanitized``."""
    body = text.or_empty("text_content")
    return posts.select(
        "post_id",
        text.strip_commas(body).alias("no_commas"),
        text.collapse_white_space(body).alias("collapsed"),
        text.keep_ascii(body).alias("ascii_only"),
        text.flatten_breaks(body).alias("no_breaks"),
        text.sanitize(body).alias("sanitized"),
    )


def tokenize(posts: DataFrame) -> DataFrame:
    """Return each post's space-separated tokens with total and distinct token counts."""
    return posts.select("post_id", text.words(*TEXT_FIELDS).alias("words")).select(
        "post_id",
        F.array_join("words", " ").alias("tokens"),
        F.size("words").alias("token_count"),
        F.size(F.array_distinct("words")).alias("distinct_tokens"),
    )


def measure_sanitizer_loss(posts: DataFrame) -> DataFrame:
    """Measure the characters, letters and entire titles removed by ASCII sanitization, per community."""

    def sum_text_length(title_col: str, body_col: str) -> Column:
        return F.sum(F.length(F.concat_ws("", title_col, body_col)))

    post_metrics = posts.select(
        "community",
        *TEXT_FIELDS,
        text.sanitize("title").alias("clean_title"),
        text.sanitize("text_content").alias("clean_body"),
        F.regexp_count(
            F.concat_ws("", *TEXT_FIELDS), F.lit(r"[\P{ASCII}&&\p{L}]")
        ).alias("letters_lost"),
    )
    return post_metrics.groupBy("community").agg(
        F.count("*").alias("posts"),
        sum_text_length(*TEXT_FIELDS).alias("chars_before"),
        sum_text_length("clean_title", "clean_body").alias("chars_after"),
        F.sum("letters_lost").alias("letters_lost"),
        F.count_if(F.col("letters_lost") > 0).alias("posts_damaged"),
        F.count_if((F.col("title") != "") & (F.trim("clean_title") == "")).alias(
            "titles_emptied"
        ),
    )


def measure_stop_list_effect(stop_lists: DataFrame, posts: DataFrame) -> DataFrame:
    """For each distinct stop word, count its list entries, the lists containing it and the tokens it removes."""
    stop_word_lookup = Lookup(
        stop_lists.select(
            "list_no", F.explode(text.split_list("entries")).alias("word")
        )
        .groupBy("word")
        .agg(F.count("*").alias("listings"), F.count_distinct("list_no").alias("lists"))
    )
    matched_tokens = stop_word_lookup.join(
        explode_keywords(posts, StopWords()), ["word"], "left_semi"
    )
    removed_counts = matched_tokens.groupBy("word").agg(F.count("*").alias("removed"))
    return stop_word_lookup.table.join(removed_counts, "word", "left").fillna(
        {"removed": 0}
    )
