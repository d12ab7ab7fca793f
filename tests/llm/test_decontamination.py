"""Tests for Smith-Waterman against a full-matrix reference, and for detecting injected benchmark contamination."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    words,
)
from wordtide.llm.alignment import GAP, MATCH, MISMATCH, smith_waterman
from wordtide.llm.decontamination import Decontaminator
from wordtide.llm.queries import benchmark_copies
from wordtide.llm.tables import read_table

SEQUENCES = st.lists(st.integers(0, 3), max_size=15)


def benchmark(spark, texts):
    return create_df(spark, "item_id long, text string", enumerate(texts))


def reference_alignment_score(a: list[int], b: list[int]) -> int:
    scores = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, j in np.ndindex(len(a), len(b)):
        match_score = MATCH if a[i] == b[j] else MISMATCH
        scores[i + 1, j + 1] = max(
            0,
            scores[i, j] + match_score,
            scores[i, j + 1] + GAP,
            scores[i + 1, j] + GAP,
        )
    return scores.max()


@settings(deadline=None, max_examples=200)
@given(SEQUENCES, SEQUENCES)
def test_alignment_score_and_span_match_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_detects_reworded_copies_and_ignores_incidental_overlap(spark):
    item = words(1, 40)
    japanese_item = "次の文章を読んで質問に答えなさい"
    reworded = [word if position % 5 else "other" for position, word in enumerate(item)]
    contaminated = [
        " ".join(item),
        "“" + ",\n".join(item).upper() + "”",
        " ".join(reworded),
        apply_random_edits(" ".join(item), 0, 7),
        " ".join(item[20:] + item[:20]),
        " ".join(item[:14]),
        f"はい{japanese_item}以上",
    ]
    clean = [" ".join(item[5:11]), " ".join(reversed(item)), "too short"]
    texts = [
        f"{generate_text(n + 10, 50 if n else 30_000)} {text} {generate_text(9, 9)}"
        for n, text in enumerate(contaminated + clean)
    ]
    benchmark_df = benchmark(spark, [contaminated[0], japanese_item, "too short", None])
    matches_df = Decontaminator().find(
        documents(spark, texts + EDGE_CASE_TEXTS), benchmark_df
    )
    assert rows(matches_df, "doc_id", "item_id") == [
        *((doc_id, 0) for doc_id in range(6)),
        (6, 1),
    ]
    assert rows(matches_df)[0] == (0, 0, 30_000, 30_040, 80, 1.0)


def test_detects_widespread_contamination_and_ignores_shared_instruction(spark):
    instruction = generate_text(1, 20)
    items = [f"{instruction} {generate_text(seed, 20)}" for seed in range(10, 22)]
    texts = [
        f"{generate_text(100 + n, 10)} {generate_text(10, 14) if n % 3 else instruction}"
        for n in range(90)
    ]
    matches_df = Decontaminator(rare_count=5).find(
        documents(spark, texts), benchmark(spark, items)
    )
    assert rows(matches_df, "doc_id", "item_id") == [(n, 0) for n in range(90) if n % 3]


def test_detects_single_seed_match_regardless_of_frequency(spark):
    item = words(1, 14)
    # A synthetic rewording that preserves only one 4-gram.
    reworded = " ".join(
        "other" if position in (3, 8, 11) else word
        for position, word in enumerate(item)
    )
    for num_copies in (1000, 1001):
        texts = [
            f"{generate_text(10 + n % 3, n % 20)} {reworded}" for n in range(num_copies)
        ]
        matches = rows(
            Decontaminator().find(
                documents(spark, texts), benchmark(spark, [" ".join(item)])
            )
        )
        assert len(matches) == num_copies
        assert matches == [
            (n, 0, n % 20, n % 20 + 14, 19, 19 / 28) for n in range(num_copies)
        ]


def test_shared_body_matches_every_benchmark_item(spark):
    body = generate_text(1, 45)
    benchmark_df = benchmark(
        spark, [f"{body} {generate_text(seed, 5)}" for seed in range(10, 19)]
    )
    matches = rows(
        Decontaminator().find(
            documents(spark, [f"{generate_text(2, 10)} {body}", generate_text(3, 50)]),
            benchmark_df,
        )
    )
    assert matches == [(0, item_id, 10, 55, 90, 0.9) for item_id in range(9)]


def test_remove_filters_rows_by_text_not_doc_id(spark, at_scale):
    item = generate_text(1, 20)
    docs_df = documents(spark, [item, "clean", item, item, None], [1, 1, 1, None, None])
    clean_df = Decontaminator().remove(docs_df, benchmark(spark, [item] * 20))
    assert clean_df.dtypes == docs_df.dtypes
    assert rows(clean_df, "doc_id", "text") == [(None, None), (1, "clean")]


def test_empty_tables(spark):
    assert (
        Decontaminator()
        .find(documents(spark, []), benchmark(spark, [generate_text(1, 20)]))
        .isEmpty()
    )
    assert (
        Decontaminator()
        .remove(documents(spark, [generate_text(1, 20)]), benchmark(spark, []))
        .count()
        == 1
    )


def test_detects_all_exact_matches_in_sample_data(spark, sample_dir):
    docs, items = (
        rows(read_table(spark, sample_dir, name)) for name in ("documents", "benchmark")
    )
    normalized_items = [(item_id, " ".join(text.split())) for item_id, text in items]
    exact_matches = {
        (doc[0], item_id)
        for doc in docs
        for item_id, text in normalized_items
        if text in " ".join(doc[1].split())
    }
    assert (
        exact_matches
        and set(rows(benchmark_copies(spark, sample_dir), "doc_id", "item_id"))
        >= exact_matches
    )
