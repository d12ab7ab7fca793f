"""Tests for HyperMinHash sketches, and for near-duplicate clustering against a brute-force all-pairs reference."""

import re
from itertools import combinations

import duckdb
import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    words,
)
from wordtide.llm import hyperminhash, sql
from wordtide.llm.near_duplicates import NearDuplicates
from wordtide.llm.queries import near_duplicate_groups
from wordtide.settings import ROWS_PER_CHUNK
from wordtide.storage import configured


def brute_force_near_duplicates(texts: list[str | None]) -> list[tuple]:
    shingles = []
    for text in texts:
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles.append(
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def make_sketch_pairs(
    num_shared: int, num_unique: int, num_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.random.default_rng(0).integers(
        1 << 64, size=(num_pairs, num_shared + 2 * num_unique), dtype=np.uint64
    )
    set_ids = np.repeat(np.arange(num_pairs), num_shared + num_unique)
    return tuple(
        hyperminhash.sketch(set_ids, part.ravel(), num_pairs)
        for part in (hashes[:, num_unique:], hashes[:, :-num_unique])
    )


@pytest.mark.parametrize("shared, own", [(6, 1), (60, 10), (6000, 1000)])
def test_jaccard_estimate_and_band_collision_rate_across_set_sizes(shared, own):
    a, b = make_sketch_pairs(shared, own, 300)
    sizes = np.full(300, shared + own)
    assert hyperminhash.estimate_jaccard(a, b, sizes, sizes)[0].mean() == pytest.approx(
        0.75, abs=0.01
    )
    band_collisions = hyperminhash.band_keys(a, 48, 5) == hyperminhash.band_keys(
        b, 48, 5
    )
    assert band_collisions.mean() == pytest.approx(0.75**5, abs=0.02)
    assert band_collisions.any(axis=1).all()


def test_expected_collisions_match_observed_for_disjoint_sets():
    a, b = make_sketch_pairs(0, 600, 10_000)
    expected = hyperminhash.expected_collisions(np.array([600]), np.array([600]))[0]
    assert ((a == b) & (a != 0)).sum(axis=1).mean() == pytest.approx(expected, rel=0.2)


def test_matches_brute_force_on_threshold_transitive_and_edge_cases(spark):
    tokens = words(1, 400)
    chain = [" ".join(tokens[start : start + 100]) for start in range(120, -1, -12)]
    at_threshold = " ".join(tokens[300:334])
    below_threshold = " ".join(tokens[350:383])
    boundary_cases = [
        at_threshold,
        " ".join(tokens[300:344]),
        below_threshold,
        " ".join(tokens[350:394]),
    ]
    normalization_cases = ["Ab Cd", "aB\tcD\n", "É", "é", "a\xa0b", "a b", "ha " * 5]
    texts = [
        *chain,
        *boundary_cases,
        *normalization_cases,
        generate_text(2, 20_000),
        apply_random_edits(generate_text(2, 20_000), 1, 50),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    assert rows(
        NearDuplicates().components(documents(spark, texts))
    ) == brute_force_near_duplicates(texts)


@pytest.mark.parametrize("tile_size, piece_size", [(256, 250_000), (8, 5)])
def test_matches_brute_force_with_skewed_lsh_buckets(spark, tile_size, piece_size):
    base = generate_text(3, 120)
    boilerplate = generate_text(4, 40)
    near_duplicates = [
        apply_random_edits(base, seed, 2 + seed % 4) for seed in range(150)
    ]
    texts = [
        *near_duplicates,
        *(
            f"{boilerplate} {generate_text(seed, 4 + seed % 20)}"
            for seed in range(100, 200)
        ),
        *[near_duplicates[7]] * 100,
    ]
    expected = brute_force_near_duplicates(texts)
    assert 20 < sum(is_canonical for *_, is_canonical in expected) < 230
    with configured(spark, {ROWS_PER_CHUNK.key: str(piece_size)}):
        assert (
            rows(
                NearDuplicates(tile_size=tile_size).components(documents(spark, texts))
            )
            == expected
        )


def test_deduplicate_keeps_one_row_per_group_and_preserves_columns(spark):
    a, b, c = (generate_text(seed, 30) for seed in range(3))
    docs_df = documents(spark, [a, a, b, b, c, None, None], [4, 4, None, 9, 4, 1, 1])
    deduplicated_df = NearDuplicates().deduplicate(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df, "doc_id", "text") == [
        (1, None),
        (1, None),
        *sorted([(4, a), (4, c)]),
        (9, b),
    ]


def test_empty_table(spark):
    assert NearDuplicates().components(documents(spark, [])).isEmpty()


def test_matches_duckdb_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(sql.NEAR_DUPLICATE_GROUPS).to_arrow_table()
    assert_same_rows(near_duplicate_groups(spark, sample_dir), expected)
