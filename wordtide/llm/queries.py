"""Queries that run each operator on its full input table with default settings. See README.md for the tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm import toxicity
from wordtide.llm.bpe import Tokenizer
from wordtide.llm.decontamination import Decontaminator
from wordtide.llm.near_duplicates import NearDuplicates
from wordtide.llm.passages import RepeatedPassages
from wordtide.llm.quality import QualityLearner
from wordtide.llm.repeats import ExactRepeats
from wordtide.llm.spans import total_length
from wordtide.llm.tables import (
    held_out,
    read_documents,
    read_table,
    read_training_labels,
)
from wordtide.llm.urls import ALLOW, BLOCK, RuleMiner, UrlFilter, generate_weak_labels

# Explicit allow/block rules for hosts and paths. These take precedence over mined rules.
LISTED_URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the training labels."""
    docs = read_documents(spark, sf_dir)
    lexicon = toxicity.LexiconLearner().fit(
        docs, read_training_labels(spark, sf_dir, "toxic")
    )
    return _select_predictions(lexicon.score(docs), toxicity.THRESHOLD)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find passages of at least 50 words that match an earlier document, exactly or with edits."""
    return RepeatedPassages().find(read_documents(spark, sf_dir))


def benchmark_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find passages that match a benchmark item, with their alignment scores."""
    return Decontaminator().find(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    return (
        Tokenizer.load()
        .round_trip(read_documents(spark, sf_dir))
        .select(
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
                "ids_sha256"
            ),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def exact_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a digest of the remainder."""
    return (
        ExactRepeats()
        .remove(read_documents(spark, sf_dir))
        .select(
            "doc_id",
            "n_bytes",
            total_length("spans").alias("n_removed"),
            F.size("spans").cast("long").alias("n_spans"),
            F.sha2("kept", 256).alias("kept_sha256"),
        )
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return NearDuplicates().components(read_documents(spark, sf_dir))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a classifier fitted on the training labels."""
    docs = read_documents(spark, sf_dir)
    model = QualityLearner().fit(docs, read_training_labels(spark, sf_dir, "quality"))
    return _select_predictions(model.score(docs), 0.5)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page using the explicit URL rules, falling back to rules mined from the pages' weak labels."""
    pages = read_table(spark, sf_dir, "pages")
    return UrlFilter(
        LISTED_URL_RULES, RuleMiner().mine(generate_weak_labels(pages))
    ).judge(pages)


def _select_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id",
        held_out(),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
