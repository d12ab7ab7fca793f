"""Test two-stage suffix sorting and exact substring deduplication against brute force."""

import hashlib
import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)
from wordtide.llm.queries import exact_repeats
from wordtide.llm.repeats import ExactRepeats
from wordtide.llm.suffixes import common_prefix_lengths, suffix_array


def brute_force_repeats(texts: list[str | None], length: int) -> list[tuple]:
    """Return the size in bytes, removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + length]
        for text in encoded_texts
        for i in range(len(text) - length + 1)
    )
    result = []
    for text in encoded_texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        result.append((len(text), [(run[0], run[-1] + 1) for run in runs], remaining))
    return result


def assert_matches_brute_force(
    spark, operator: ExactRepeats, texts: list[str | None]
) -> None:
    actual = rows(operator.remove(documents(spark, texts)))
    assert [row[1:] for row in actual] == brute_force_repeats(texts, operator.length)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 2, 255]), st.booleans()), max_size=60),
    st.integers(1, 70),
)
def test_selected_suffixes_are_sorted_up_to_depth(flagged_bytes, depth):
    text = bytes(byte for byte, _ in flagged_bytes)
    mask = np.array([is_selected for _, is_selected in flagged_bytes], bool)
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, mask, depth)
    prefixes = [text[i : i + depth] for i in order]
    assert sorted(order) == list(np.flatnonzero(mask))
    assert prefixes == sorted(prefixes)
    expected = [
        len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:], strict=False)
    ]
    assert common_prefix_lengths(data, order, depth).tolist() == expected


def test_duplicate_periodic_and_edge_case_texts(spark):
    base = generate_text(1, 400)
    passage = generate_text(2, 60)
    texts = [
        base,
        base,
        apply_random_edits(base, 3, 6),
        f"{generate_text(4, 50)} {passage} x {passage}",
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        generate_text(5, 50_000),
        apply_random_edits(generate_text(5, 50_000), 0, 400),
    ]
    assert_matches_brute_force(
        spark,
        ExactRepeats(),
        [*texts, "b" * 200, "c" * 201, "é" * 100 + "d", "e" + "é" * 100],
    )


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(6, 100).replace("ü", "u")
    assert_matches_brute_force(
        spark,
        ExactRepeats(),
        [
            text[:150],
            text[150:300],
            text[:300],
            text[:199],
            text[301:501],
            text[301:501],
        ],
    )


@pytest.mark.parametrize("group_bytes", [2 << 20, 60])
def test_dense_repeats_with_and_without_splitting_anchor_groups(spark, group_bytes):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(120)] + [
        "ab" * 900
    ] * 2
    assert_matches_brute_force(
        spark, ExactRepeats(length=12, anchor_bytes=3, group_bytes=group_bytes), texts
    )


def test_duplicate_and_null_ids_are_treated_as_separate_documents(spark):
    duplicate_text = generate_text(7, 60)
    unique_text = generate_text(8, 60)
    result_df = ExactRepeats().remove(
        documents(spark, [duplicate_text, duplicate_text, unique_text], [5, 5, None])
    )
    assert rows(result_df, "doc_id", "kept") == [
        (None, unique_text.encode()),
        (5, b""),
        (5, b""),
    ]


def test_empty_table(spark):
    assert ExactRepeats().remove(documents(spark, [])).isEmpty()


def test_sample_documents(spark, sample_dir):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (size, spans, remaining) in zip(
            docs["doc_id"], brute_force_repeats(docs["text"], 200), strict=True
        )
    ]
    assert rows(exact_repeats(spark, sample_dir)) == expected
