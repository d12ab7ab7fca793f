"""Test closed syncmers against a reference implementation."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.helpers import create_df, get_query_plan, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, words
from wordtide.llm.syncmers import Syncmers, likeness, matching_positions


def chained_hash(tokens: list[str]) -> int:
    """Reproduce Spark's ``xxhash64`` over the token hashes as an unsigned integer."""
    seed = 42
    for token in tokens:
        seed = xxh64_intdigest(
            xxh64_intdigest(token.encode(), 42).to_bytes(8, "little"), seed
        )
    return seed


def compare_pairs(spark, compare_fn, *pairs: tuple[str | None, str | None]) -> list:
    pairs_df = create_df(
        spark, "n int, a string, b string", [(i, *pair) for i, pair in enumerate(pairs)]
    )
    anchors_df = pairs_df.withColumns(
        {name: Syncmers().anchors(F.col(name)) for name in "ab"}
    )
    return [
        value
        for _, value in rows(anchors_df.select("n", compare_fn(F.col("a"), F.col("b"))))
    ]


@pytest.mark.parametrize("k, s", [(6, 2), (3, 1), (9, 4)])
def test_anchors_are_kmers_with_min_smer_at_either_end(spark, k, s):
    tokens = words(1, 20_000) + ["ha"] * 20
    smer_sort_keys = [
        chained_hash(tokens[i : i + s]) ^ 1 << 63 for i in range(len(tokens) - s + 1)
    ]
    kmers = (smer_sort_keys[i : i + k - s + 1] for i in range(len(tokens) - k + 1))
    syncmer_positions = [
        i for i, smers in enumerate(kmers) if min(smers) in (smers[0], smers[-1])
    ]
    ((anchors,),) = rows(
        Syncmers(k, s).fingerprint(documents(spark, [" \n".join(tokens).upper()])),
        "anchors",
    )
    assert list(map(tuple, anchors)) == [
        (i, chained_hash(tokens[i : i + k]) >> 16) for i in syncmer_positions
    ]
    assert max(curr - prev for prev, curr in pairwise(syncmer_positions)) <= k - s


def test_similarity_reflects_text_overlap(spark):
    a, b, c = (generate_text(seed, 600) for seed in range(3))
    pairs = (
        (a, a),
        (f"{a} {b}", f"{c} {a}"),
        (a, b),
        (None, ""),
        (None, a),
        ("one two", "one two"),
        ("one", "two"),
    )
    assert compare_pairs(spark, likeness, *pairs) == pytest.approx(
        [1, 1 / 3, 0, 1, 0, 1, 0], abs=0.03
    )


def test_copied_passage_matches_at_constant_offset(spark):
    passage = generate_text(1, 100)
    pairs = (
        (
            f"{generate_text(2, 7)} {passage}",
            f"{generate_text(3, 40)} {passage} {generate_text(4, 9)}",
        ),
        (passage, None),
        (None, None),
    )
    matches, *null_text_matches = compare_pairs(spark, matching_positions, *pairs)
    assert {position_b - position_a for position_a, position_b in matches} == {33}
    assert len(matches) >= 95 // 4 and null_text_matches == [[], []]


def test_edge_case_and_duplicate_rows(spark):
    result_df = Syncmers().fingerprint(
        documents(
            spark, EDGE_CASE_TEXTS * 2, [None, *range(len(EDGE_CASE_TEXTS) - 1)] * 2
        )
    )
    fingerprints = [
        fingerprint for _, fingerprint in rows(result_df, "doc_id", "fingerprint")
    ]
    assert fingerprints[::2] == fingerprints[1::2]
    assert (
        fingerprints[:6] == [""] * 6
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2
    )
    assert not any(
        operator in get_query_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_empty_table(spark):
    assert Syncmers().fingerprint(documents(spark, [])).isEmpty()
