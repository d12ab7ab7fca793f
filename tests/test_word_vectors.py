"""Tests comparing word vectors with a Python reference implementation."""

from collections import Counter, defaultdict
from math import hypot, log, sqrt
from random import Random

import pytest

from tests.helpers import create_df, rows, measure_shuffle_write
from wordtide.plans.models.word_vectors import learn_vectors


def test_vectors_match_reference_and_each_pair_is_shuffled_once(spark):
    rng = Random(0)
    vocabulary = [f"w{n}" for n in range(600)]
    actual = []
    keyword_lists = [rng.choices(vocabulary, k=40) for _ in range(200)]
    pair_counts = Counter(
        (a, b)
        for keywords in keyword_lists
        for i, a in enumerate(keywords)
        for b in keywords[max(i - 4, 0) : i + 5]
        if a != b
    )
    marginals = Counter(a for a, _ in pair_counts.elements())
    smoothed_total = sum(count**0.75 for count in marginals.values())
    expected = defaultdict(Counter)
    hashes_df = create_df(spark, "w string", zip(vocabulary)).selectExpr(
        "w", "pmod(hash(w), 4096)", "signum(xxhash64(w))"
    )
    feature_hashes = {word: (index, sign) for word, index, sign in rows(hashes_df)}
    for (a, b), cooccurrences in pair_counts.items():
        weighted_pmi = log(
            cooccurrences * smoothed_total / marginals[a] / marginals[b] ** 0.75
        ) * sqrt(cooccurrences)
        expected[a][feature_hashes[b][0]] += feature_hashes[b][1] * max(weighted_pmi, 0)

    posts_df = create_df(
        spark, "post_id bigint, keywords array<string>", enumerate(keyword_lists)
    )
    shuffled_rows, _ = measure_shuffle_write(
        spark, lambda: actual.extend(learn_vectors(posts_df).collect())
    )
    assert len(actual) == len(marginals)
    for word, _, indices, values in actual:
        norm = hypot(*expected[word].values())
        expected_vector = {
            index: value / norm for index, value in expected[word].items() if value
        }
        assert dict(zip(indices, values, strict=True)) == pytest.approx(expected_vector)
    assert 0 < shuffled_rows < len(pair_counts)
