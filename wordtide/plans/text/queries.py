"""Query entry points that run text processing and type casting on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.casts import parse_strict_boolean
from wordtide.functions.text import concat_lowercase
from wordtide.operators import mapping, posts
from wordtide.operators.keywords import StopWords, count_keywords, explode_keywords
from wordtide.plans.text import cells, cleaning
from wordtide.schema import POST_FIELDS, TEXT_FIELDS
from wordtide.sources.tables import Tables


def clean_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's body after each individual cleaning step and after all steps combined."""
    return cleaning.apply_cleaning_steps(Tables(spark, data_dir).posts())


def sanitize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize each post's title and body to contain only ASCII letters, digits and spaces."""
    return posts.sanitize_posts(Tables(spark, data_dir).posts()).select(
        "post_id", *POST_FIELDS
    )


def sanitizer_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much text the sanitizer removes per community, to help decide where to disable it."""
    return cleaning.measure_sanitizer_loss(Tables(spark, data_dir).posts())


def combine_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each post's title and body into one lowercase string."""
    return (
        Tables(spark, data_dir)
        .posts()
        .select("post_id", concat_lowercase(*TEXT_FIELDS).alias("text"))
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each unsanitized post into words using Unicode-aware tokenization."""
    return cleaning.tokenize(Tables(spark, data_dir).posts())


def token_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode posts into one row per token, including stop words."""
    return explode_keywords(Tables(spark, data_dir).posts(), StopWords(), "post_id")


def stopword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode posts into one row per token, excluding stop words."""
    reader = Tables(spark, data_dir)
    return explode_keywords(reader.posts(), reader.stop_words(), "post_id")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the history, including stop words."""
    return count_keywords(
        Tables(spark, data_dir).read("post_history", spread=True), StopWords()
    )


def stopword_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stop lists and count the tokens each entry removes from the history, including unused entries."""
    reader = Tables(spark, data_dir)
    return cleaning.measure_stop_list_effect(
        reader.read("stop_lists"), reader.read("post_history", spread=True)
    )


def apply_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw values to the post schema and list the fields that failed to cast."""
    raw_posts = Tables(spark, data_dir).read("raw_posts")
    return mapping.apply_mapping(
        raw_posts, mapping.POST_MAPPING, keep=["row_id"], failures="failed_fields"
    )


def parse_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw numeric field as an integer, falling back to float and then to null."""
    return cells.parse_numeric_cells(
        Tables(spark, data_dir).read("raw_posts"), "row_id"
    )


def parse_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw ``is_video`` flag as a boolean, accepting only ``true`` and ``false``."""
    raw_flag = F.col("is_video")
    raw_posts = Tables(spark, data_dir).read("raw_posts")
    return raw_posts.select(
        "row_id",
        raw_flag.alias("raw_value"),
        parse_strict_boolean(raw_flag).alias("is_video"),
    )


def stringify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every post field in the history to its CSV string representation."""
    return posts.stringify(
        Tables(spark, data_dir).read("post_history").select(*POST_FIELDS)
    )
