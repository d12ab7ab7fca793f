"""Test the attention network against numerical gradients, and the classifier on held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from wordtide.llm.attention import GatedAttention, TrainingConfig
from wordtide.llm.quality import QualityLearner
from wordtide.llm.queries import quality_scores
from wordtide.llm.tables import read_table

LABELS_SCHEMA = "doc_id long, label int"


def generate_noisy_text(seed: int) -> str:
    """Generate clean text with one synthetic low-quality passage at a seed-dependent position."""
    return f"{generate_text(seed, 100 * (seed % 7))} {generate_text(-seed, 60).upper().replace(' ', '!! ')} {generate_text(seed + 1, 300)}"


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    bag_sizes = np.array([1, 4, 2, 3])
    labels = np.array([1, 0, 1, 0])
    instances = rng.normal(size=(bag_sizes.sum(), 3))
    network = GatedAttention.fit(
        instances, bag_sizes, labels, TrainingConfig(hidden=4, attention=2, steps=30)
    )

    def compute_loss() -> float:
        return -np.log(
            abs(1 - labels - network.predict(instances, bag_sizes)[0])
        ).mean()

    for name, gradient in network.gradients(instances, bag_sizes, labels).items():
        for index in np.ndindex(gradient.shape):
            loss_before = compute_loss()
            network.weights[name][index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_low_quality_passage_gets_highest_attention(spark):
    texts = [
        generate_text(n, 360 + 100 * (n % 7)) if n % 2 else generate_noisy_text(n)
        for n in range(400)
    ]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [*((n, n % 2) for n in range(400)), (1, 1), (3, None), (None, 0), (999, 0)],
    )
    model = QualityLearner().fit(documents(spark, texts), labels_df)
    (_, noisy_score, passages), (_, clean_score, _) = rows(
        model.score(
            documents(spark, [generate_noisy_text(1004), generate_text(2000, 700)])
        )
    )
    assert noisy_score < 0.2 and clean_score > 0.8
    start, end, _ = max(passages, key=lambda passage: passage.attention)
    assert b"!!" in generate_noisy_text(1004).encode()[start:end]


def test_passages_cover_edge_case_and_long_texts_with_small_sample_limit(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 50_000)]
    docs_df = documents(spark, texts * 2, [None, *range(len(texts) - 1)] * 2)
    model = QualityLearner(max_rows=6, max_passages=10).fit(
        docs_df, create_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(9)])
    )
    for text, (_, score, passages) in zip(
        texts, rows(model.score(docs_df))[::2], strict=True
    ):
        assert 0 <= score <= 1
        assert [0, *(passage.end for passage in passages)] == [
            *(p.start for p in passages),
            len((text or "").encode()),
        ]
        assert sum(passage.attention for passage in passages) == pytest.approx(
            1, abs=1e-4
        )


def test_empty_tables(spark):
    model = QualityLearner().fit(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert model.score(documents(spark, [])).isEmpty()
    assert rows(model.score(documents(spark, ["text"])), "score") == [(0.5,)]


def test_held_out_sample_documents(spark, sample_dir):
    predictions_df = (
        quality_scores(spark, sample_dir)
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .filter("held_out")
    )
    recall_df = predictions_df.groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    )
    assert min(recall for _, recall in rows(recall_df)) >= 0.9
