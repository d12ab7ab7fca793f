"""Keyword search over posts: an inverted index and BM25 ranking."""

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.text import words
from wordtide.operators.keywords import StopWords, extract_keyword_lists
from wordtide.operators.ranking import by_count, top_per_group
from wordtide.storage import materialize

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
_BM25_K1 = 1.2
_BM25_B = 0.75


class KeywordIndex:
    """An inverted index stored as Parquet.

    Postings are hash-partitioned by word into ``buckets`` and sorted by word within each file, so a lookup
    reads one bucket and skips most of its row groups. Readers must use the bucket count the index was built with.
    """

    _COLUMNS = "word string, post_id bigint, occurrences int, first_position int, in_title boolean, bucket int"

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 16):
        self.spark = spark
        self.folder = folder
        self.buckets = buckets

    def build(self, posts: DataFrame, stop_words: StopWords) -> None:
        """Index ``posts`` (one row per post) into a new folder. Keyword positions are 1-based, title first.

        Postings are computed within each post's row, so no task holds aggregation state for all its words and posts.
        """
        tokens = posts.select(
            "post_id",
            words("title").alias("in_title"),
            words("text_content").alias("in_body"),
        )
        for col_name in ("in_title", "in_body"):
            tokens = stop_words.drop_elements(tokens, col_name, "post_id")
        keywords = F.concat("in_title", "in_body")
        indexed = F.transform(
            keywords,
            lambda word, position: F.struct(
                word.alias("word"), position.alias("place")
            ),
        )
        docs = tokens.select(
            "post_id",
            F.size("in_title").alias("title_length"),
            F.sort_array(indexed).alias("uses"),
        )
        occurrences = F.col("uses")
        run_starts = F.col("starts")

        def mark_run_start(occurrence: Column, index: Column) -> Column:
            return F.when(
                ~occurrence["word"].eqNullSafe(F.get(occurrences, index - 1)["word"]),
                index,
            )

        def build_posting(start: Column, index: Column) -> Column:
            return F.struct(
                occurrences[start]["word"].alias("word"),
                "post_id",
                (
                    F.coalesce(F.get(run_starts, index + 1), F.size(occurrences))
                    - start
                ).alias("occurrences"),
                (occurrences[start]["place"] + 1).alias("first_position"),
                (occurrences[start]["place"] < F.col("title_length")).alias("in_title"),
            )

        grouped = docs.withColumn(
            "starts", F.array_compact(F.transform(occurrences, mark_run_start))
        )
        postings = grouped.select(
            F.inline_outer(F.transform(run_starts, build_posting))
        ).dropna(subset="word")
        (
            postings.withColumn("bucket", self._bucket(F.col("word")))
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket", "word", "post_id")
            .write.parquet(self.folder, partitionBy="bucket")
        )

    def read(self) -> DataFrame:
        return self._entries().drop("bucket")

    def lookup(self, word: str) -> DataFrame:
        """Return the postings for one keyword."""
        predicate = (F.col("bucket") == self._bucket(F.lit(word))) & (
            F.col("word") == word
        )
        return self._entries().filter(predicate).drop("bucket")

    def _entries(self) -> DataFrame:
        return self.spark.read.schema(self._COLUMNS).parquet(self.folder)

    def _bucket(self, word: Column) -> Column:
        return F.pmod(F.hash(word), F.lit(self.buckets))


def find_example_posts(
    posts: DataFrame, stop_words: StopWords, top_k: int = 10, per_keyword: int = 5
) -> DataFrame:
    """Return the posts with the highest BM25 ``relevance`` for each of the ``top_k`` most frequent keywords."""
    docs = materialize(extract_keyword_lists(posts, stop_words))
    counts = docs.select(F.explode("keywords").alias("word")).groupBy("word").count()
    top_words = [row.word for row in counts.orderBy(*by_count()).take(top_k)]
    num_docs, mean_length, *doc_freqs = docs.agg(
        F.count("*"),
        F.avg(F.size("keywords")),
        *(F.count_if(F.array_contains("keywords", word)) for word in top_words),
    ).first()
    idfs = [
        log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        for doc_freq in doc_freqs
    ]
    idf_by_word = F.map_from_arrays(
        F.lit(top_words).cast("array<string>"), F.lit(idfs).cast("array<double>")
    )

    doc_length = F.size("keywords")
    term_stats = docs.select(
        "post_id", "keywords", F.explode(idf_by_word).alias("word", "rarity")
    ).select(
        "post_id",
        "word",
        "rarity",
        doc_length.alias("length"),
        (doc_length - F.size(F.array_remove("keywords", F.col("word")))).alias(
            "frequency"
        ),
    )
    term_freq = F.col("frequency")
    length_norm = _BM25_K1 * (
        1 - _BM25_B + _BM25_B * F.col("length") / F.lit(mean_length)
    )
    scored = term_stats.filter(term_freq > 0).withColumn(
        "relevance",
        F.col("rarity") * (_BM25_K1 + 1) * term_freq / (term_freq + length_norm),
    )
    top_posts = top_per_group(
        scored, ["word"], [F.round("relevance", 9).desc(), "post_id"], per_keyword
    )
    return top_posts.select("word", "rank", "post_id", "relevance")
