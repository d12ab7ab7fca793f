"""Topic modelling over all keywords with variational latent Dirichlet allocation (Blei, Ng and Jordan, 2003)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.joins import Lookup
from wordtide.operators.ranking import top_per_group
from wordtide.operators.word_matrix import Block, to_list_array, sum_arrays, word_matrix

# A word that appears in this fraction of posts gets half weight. Unweighted, common words would dominate every topic.
_COMMON_WORD_THRESHOLD = 0.03
# Dirichlet prior for both the topic-word and document-topic distributions.
_PRIOR = 0.05

_NUM_ITERATIONS = 8
_INFERENCE_STEPS_PER_POST = 12

_TOPIC_SHARES_SCHEMA = "post_id bigint, topic_shares array<double>"


def learn_topics(
    posts: DataFrame, folder: str, topics: int = 20, words_per_topic: int = 10
) -> DataFrame:
    """Fit an LDA model on the posts' ``keywords`` and return each topic's most probable words.

    Writes each keyword's per-topic ``probabilities`` to ``<folder>/model`` and each post's ``topic_shares`` to
    ``<folder>/shares``. Posts without keywords get all-zero shares. ``posts`` is read several times.
    """
    # Deduplicate words within each post so that a body repeating one word cannot become its own topic.
    mentions = posts.select(
        "post_id", F.explode(F.array_distinct("keywords")).alias("word")
    )
    scaled_doc_freq = F.count("*") / max(
        _COMMON_WORD_THRESHOLD * posts.count(), words_per_topic
    )
    vocabulary = Lookup(
        mentions.groupBy("word").agg(
            (1 / (1 + F.pow(scaled_doc_freq, 2))).alias("value")
        )
    )
    initial_weights = (
        1 + F.xxhash64("word", F.lit(topic)) / 2.0**65 for topic in range(topics)
    )
    word_topic_counts = vocabulary.table.select(
        "word", F.array(*initial_weights).alias("weights")
    )

    with word_matrix(vocabulary.join(mentions, ["word"]), topics) as matrix:
        for _ in range(_NUM_ITERATIONS if vocabulary.row_count else 0):
            inference = _TopicInference(word_topic_counts, topics, vocabulary.row_count)
            word_topic_counts = matrix.total(
                inference.affinities(word_topic_counts), inference.expected_counts
            )
        inference = _TopicInference(word_topic_counts, topics, vocabulary.row_count)
        shares = matrix.apply(
            inference.affinities(word_topic_counts),
            inference.shares,
            _TOPIC_SHARES_SCHEMA,
        )
        shares_or_zeros = F.coalesce("topic_shares", F.lit([0.0] * topics)).alias(
            "topic_shares"
        )
        posts.join(shares, "post_id", "left").select(
            "post_id", shares_or_zeros
        ).write.parquet(f"{folder}/shares")

    normalized = F.zip_with(
        "weights",
        F.lit(inference.totals.tolist()),
        lambda count, total: (count + _PRIOR) / total,
    )
    model = word_topic_counts.select("word", normalized.alias("probabilities"))
    model.write.parquet(f"{folder}/model")
    topic_words = model.select(
        "word", F.posexplode("probabilities").alias("topic", "probability")
    )
    top_words = top_per_group(
        topic_words, ["topic"], [F.desc("probability"), "word"], words_per_topic
    )
    return top_words.select("topic", "rank", "word", "probability")


class _TopicInference:
    """Infers the topics of a block's posts, given the expected count of each word in each topic."""

    def __init__(self, word_topic_counts: DataFrame, topics: int, vocab_size: int):
        topic_totals = word_topic_counts.agg(
            sum_arrays(F.col("weights"), topics)
        ).first()[0]
        self.totals = np.nan_to_num(np.array(topic_totals, float)) + _PRIOR * vocab_size

    def affinities(self, word_topic_counts: DataFrame) -> DataFrame:
        """Convert counts to the word-topic weights used for inference, as float32 to halve the data sent to blocks."""

        def convert_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                weights = (
                    batch["weights"].flatten().to_numpy().reshape(-1, len(self.totals))
                )
                affinity = to_list_array(
                    _exp_digamma(weights + _PRIOR) / _exp_digamma(self.totals)
                )
                yield pa.record_batch(
                    {
                        "word": batch["word"],
                        "weights": affinity.cast(pa.list_(pa.float32())),
                    }
                )

        return word_topic_counts.mapInArrow(
            convert_batches, "word string, weights array<float>"
        )

    def expected_counts(self, block: Block) -> tuple[pa.Array, np.ndarray]:
        return block.words, block.by_word(self._assignments(block))

    def shares(self, block: Block) -> pa.Table:
        counts = block.by_post(self._assignments(block)).astype(float) + _PRIOR
        return pa.table(
            {
                "post_id": block.posts,
                "topic_shares": to_list_array(counts / counts.sum(axis=1)[:, None]),
            }
        )

    def _assignments(self, block: Block) -> np.ndarray:
        """Compute soft topic assignments for each matrix entry, scaled to sum to the entry's value."""
        affinity = block.weights[block.column]
        post_topic_weights = np.ones((len(block.posts), len(self.totals)), np.float32)
        for _ in range(_INFERENCE_STEPS_PER_POST):
            assignments = affinity * post_topic_weights[block.row]
            assignments *= (block.value / np.einsum("ij->i", assignments)).astype(
                np.float32
            )[:, None]
            post_topic_weights = _exp_digamma(block.by_post(assignments) + _PRIOR)
        return assignments


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(values))`` with two recurrence steps and the leading terms of the asymptotic series."""
    shifted = values + 1.5
    return (shifted + 1 / (24 * shifted)) * np.exp(-1 / values - 1 / (values + 1))
