"""Test chaining and alignment against quadratic reference implementations, and passage detection on synthetic copies."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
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
from wordtide.llm.alignment import edit_distance
from wordtide.llm.brackets import Brackets
from wordtide.llm.chaining import chains
from wordtide.llm.matching import Matches
from wordtide.llm.passages import RepeatedPassages
from wordtide.llm.queries import repeated_passages
from wordtide.llm.seeds import SharedSeeds
from wordtide.llm.tables import read_table
from wordtide.llm.words import Sequences
from wordtide.storage import glob, get_shared_folder


def levenshtein(a: list, b: list) -> int:
    costs = list(range(len(b) + 1))
    for row, word_a in enumerate(a, 1):
        prev_costs, costs = costs, [row]
        for column, word_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[column] + (word_a != word_b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def replace_words(passage: list[str], positions, variant_id: int) -> str:
    """Return the passage as text with a unique word substituted at each given position."""
    return " ".join(
        f"other{variant_id}x{pos}" if pos in positions else word
        for pos, word in enumerate(passage)
    )


def check_sound_and_complete(
    texts: dict[int, str | None], passages: list[tuple]
) -> None:
    """Assert that every passage matches its source and no 50-word sequence remains intact in two documents."""
    tokens_by_doc = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    remaining = {doc_id: list(tokens) for doc_id, tokens in tokens_by_doc.items()}
    for doc_id, start, end, source, source_start, source_end, edits in passages:
        assert (
            source < doc_id
            and end - start >= 50
            and edits <= 0.2 * (end - start) + 1e-9
        )
        assert (
            edit_distance(
                tokens_by_doc[doc_id][start:end],
                tokens_by_doc[source][source_start:source_end],
                edits,
            )
            is not None
        )
        remaining[doc_id][start:end] = [None] * (end - start)
    ngram_sets = (
        {tuple(tokens[i : i + 50]) for i in range(len(tokens) - 49)}
        for tokens in remaining.values()
    )
    assert (
        max(
            Counter(
                ngram for ngrams in ngram_sets for ngram in ngrams if None not in ngram
            ).values()
        )
        == 1
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(0, 60), st.integers(1, 9)),
        min_size=1,
        max_size=25,
    )
)
def test_first_chain_has_highest_score(anchors):
    def gap_penalty(prev, curr):
        gaps = [curr[axis] - prev[axis] - prev[2] for axis in (0, 1)]
        return 0.25 * sum(gaps) if min(gaps) >= 0 else float("inf")

    best_scores = {}
    for anchor in sorted(anchors):
        best_scores[anchor] = anchor[2] + max(
            [
                0,
                *(
                    score - gap_penalty(prev, anchor)
                    for prev, score in best_scores.items()
                ),
            ]
        )
    actual = list(chains(anchors, 0.25))
    assert sum(length for *_, length in actual[0]) - sum(
        gap_penalty(*pair) for pair in pairwise(actual[0])
    ) == max(best_scores.values())
    assert sorted(anchor for chain in actual for anchor in chain) == sorted(anchors)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=12),
    st.lists(st.integers(0, 2), max_size=12),
    st.integers(0, 12),
)
def test_edit_distance(a, b, limit):
    distance = levenshtein(a, b)
    assert edit_distance(a, b, limit) == (distance if distance <= limit else None)


def test_finds_exact_and_near_duplicates_and_ignores_short_ones(spark):
    min_length_passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    long_passage = generate_text(3, 300)
    texts = [
        f"{generate_text(10, 20)} {min_length_passage} {generate_text(11, 30)} {short_passage} {generate_text(12, 30)} {long_passage}",
        f"{generate_text(13, 7)} {min_length_passage.upper().replace('Ü', 'ü')} {generate_text(14, 40)}",
        f"{generate_text(15, 70)} {short_passage} {generate_text(16, 40)}",
        f"{generate_text(17, 30_000)} {apply_random_edits(long_passage, 0, 18)} {generate_text(18, 40)}",
        f"{generate_text(19, 80)} {generate_text(19, 80)}",
        *EDGE_CASE_TEXTS,
    ]
    exact, fuzzy = rows(RepeatedPassages().find(documents(spark, texts)))
    assert exact == (1, 7, 57, 0, 20, 70, 0)
    assert (
        fuzzy[0] == 3
        and 30_000 <= fuzzy[1] < 30_015
        and fuzzy[2] - fuzzy[1] > 270
        and 10 < fuzzy[-1] <= 18
    )


def test_finds_short_duplicates_down_to_min_identity(spark):
    rng, texts = random.Random(0), []
    for length, step in product((50, 60, 80, 100), (5, 7, 10, 12, 20)):
        inner_positions = range(4, length - 4)
        for positions in [
            inner_positions[::step],
            *(rng.sample(inner_positions, length // step) for _ in range(9)),
        ]:
            passage = words(len(texts), length)
            texts += [" ".join(passage), replace_words(passage, positions, len(texts))]
    actual = rows(RepeatedPassages().find(documents(spark, texts)))
    assert (
        len({doc_id for doc_id, _, _, source, *_ in actual if source == doc_id - 1})
        == 200
    )
    check_sound_and_complete(dict(enumerate(texts)), actual)


def test_unrelated_words_between_duplicates_are_not_matched(spark):
    first = generate_text(1, 400)
    second = generate_text(2, 400)
    texts = [f"{first} {generate_text(seed, 40)} {second}" for seed in (3, 4)]
    assert rows(RepeatedPassages().find(documents(spark, texts)), "start", "end") == [
        (0, 400),
        (440, 840),
    ]


def test_finds_duplicates_despite_earlier_partial_matches(spark):
    passage, rng = words(1, 120), random.Random(0)
    fragments = [" ".join(passage[start : start + 30]) for start in range(0, 100, 10)]
    spans = [
        (start := rng.randrange(70), start + rng.randrange(40, 70)) for _ in range(60)
    ]
    copies = [
        f"{generate_text(100 + n, 9)} {' '.join(passage[start:end])}"
        for n, (start, end) in enumerate(spans)
    ]
    texts = [
        *fragments,
        *copies,
        "ha ho " * 200,
        f"{generate_text(2, 5)} {'ha ho ' * 300}",
        "ha " * 49,
        "ha " * 80,
        "ha " * 60,
    ]
    check_sound_and_complete(
        dict(enumerate(texts)), rows(RepeatedPassages().find(documents(spark, texts)))
    )


def test_finds_near_duplicates_despite_earlier_partial_matches(spark):
    plain, bracketed = words(1, 120), words(2, 120)
    texts = [
        " ".join(passage[start : start + 30])
        for passage in (plain, bracketed)
        for start in range(0, 100, 10)
    ] * 3
    # These documents match both ends of the passage at the right distance but differ in the middle.
    texts += [
        replace_words(bracketed[20:80], range(15, 45), variant_id)
        for variant_id in range(3)
    ]
    expected = set()
    for passage in (plain[20:80], bracketed[20:80]):
        source = len(texts)
        texts += [
            " ".join(passage),
            replace_words(passage, [30], 5),
            replace_words(passage, range(5, 55, 7), 6),
        ]
        texts.append(" ".join([*passage[:20], *passage[23:40], "added", *passage[40:]]))
        expected |= {
            (doc_id, 0, len(texts[doc_id].split()), source)
            for doc_id in range(source + 1, len(texts))
        }
    actual = rows(RepeatedPassages().find(documents(spark, texts)))
    assert len(expected & {passage[:4] for passage in actual}) == 6
    check_sound_and_complete(dict(enumerate(texts)), actual)


def test_avoids_all_pairs_comparison_when_only_passage_ends_match(spark, monkeypatch):
    pair_counts = []
    original_compare = RepeatedPassages._compared

    def compare_spy(self, pairs, *args):
        pair_counts.append(pairs.count())
        return original_compare(self, pairs, *args)

    monkeypatch.setattr(RepeatedPassages, "_compared", compare_spy)
    # Synthetic spam: a shared prefix and suffix around a repeated word unique to each document.
    texts = ["ha " * 15 + f"own{doc_id} " * 38 + "ho " * 15 for doc_id in range(200)]
    assert RepeatedPassages().find(documents(spark, texts)).isEmpty()
    assert len(texts) - 1 <= sum(pair_counts) < 2 * len(texts)


def test_avoids_all_pairs_comparison_when_difference_exceeds_max_gap(
    spark, monkeypatch
):
    pair_counts = []
    original_compare = RepeatedPassages._compared

    def compare_spy(self, pairs, *args):
        pair_counts.append(pairs.count())
        return original_compare(self, pairs, *args)

    monkeypatch.setattr(RepeatedPassages, "_compared", compare_spy)
    # Synthetic spam whose unique words fit a passage's edit limit but exceed the maximum gap. The last text just fits.
    texts = ["ha " * 24 + f"own{doc_id} " * 12 + "ho " * 24 for doc_id in range(200)]
    texts.append("ha " * 24 + "own150 " + "other " * 10 + "own150 " + "ho " * 24)
    assert rows(RepeatedPassages().find(documents(spark, texts))) == [
        (200, 0, 60, 150, 0, 60, 10)
    ]
    assert len(texts) - 1 <= sum(pair_counts) < 2 * len(texts)


def test_finds_duplicate_with_max_gap_despite_earlier_candidates(spark):
    passage = words(1, 70)
    texts = [
        " ".join([*passage[:30], *words(seed, 13), *passage[40:]]) for seed in (2, 3)
    ]
    texts += [" ".join(passage), replace_words(passage, range(30, 40), 1)]
    assert (3, 0, 70, 2, 0, 70, 10) in rows(
        RepeatedPassages().find(documents(spark, texts))
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.booleans()), max_size=12),
    st.lists(st.integers(0, 2), max_size=12),
)
def test_match_runs_equal_brute_force(flagged_values, b):
    a = [value for value, _ in flagged_values]
    mask = [is_selected for _, is_selected in flagged_values]
    hits = {
        (x, y)
        for x, y in product(range(len(a)), range(len(b)))
        if mask[x] and a[x] == b[y]
    }
    starts = [(x, y) for x, y in hits if (x - 1, y - 1) not in hits]
    expected_runs = [
        (x, y, next(n for n in range(13) if (x + n, y + n) not in hits))
        for x, y in starts
    ]
    two_row_batches = (
        Sequences(np.array(values * 2, np.uint64), np.arange(3) * len(values))
        for values in (a, b)
    )
    actual = Matches(*two_row_batches).runs(np.flatnonzero(mask * 2))
    assert sorted(zip(*actual, strict=True)) == sorted(
        (row, *run) for row in (0, 1) for run in expected_runs
    )


def test_remove_preserves_schema_first_occurrences_and_null_or_empty_texts(
    spark, at_scale
):
    passage = generate_text(1, 60)
    texts = [passage, passage, f"Kü\n{passage}\nzo", None, "", passage]
    docs_df = documents(spark, texts, [3, 3, 4, 5, 6, None])
    deduplicated_df = RepeatedPassages().remove(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df, "doc_id", "text", "rest") == [
        (3, passage, "rest"),
        (4, "Kü\n\nzo", "rest"),
        (5, None, "rest"),
        (6, "", "rest"),
    ]


def test_find_cleans_up_intermediate_tables(spark):
    table_pattern = f"{get_shared_folder(spark)}/table-*"
    tables_before = set(glob(spark, table_pattern))
    passages_df = RepeatedPassages().find(documents(spark, [generate_text(1, 60)] * 2))
    assert len(set(glob(spark, table_pattern)) - tables_before) == 1
    assert rows(passages_df) == [(1, 0, 60, 0, 0, 60, 0)]


def test_sliced_bracket_join_matches_unsliced_result(spark, monkeypatch):
    seeds = SharedSeeds(
        create_df(
            spark, "key long, text string", enumerate([generate_text(1, 70)] * 4)
        ),
        4,
    )
    brackets = Brackets(50, 0.8, 4, 44, 10)
    table_pattern = f"{get_shared_folder(spark)}/table-*"
    unsliced_rows = rows(brackets.shared(seeds.lists, seeds.lists, seeds.words))
    expected_groups = [(1, True), (2, True), (3, True), (1, False), (2, False)]
    assert Counter((key, *rest) for key, _, *rest in unsliced_rows) == {
        (*group, 0, 1): 231 for group in expected_groups
    }

    monkeypatch.setattr("wordtide.llm.brackets._SMALLEST_SLICE", 1000)
    num_tables_before = len(glob(spark, table_pattern))
    assert rows(brackets.shared(seeds.lists, seeds.lists, seeds.words)) == unsliced_rows
    assert len(glob(spark, table_pattern)) == num_tables_before + 3


def test_empty_table(spark):
    assert RepeatedPassages().remove(documents(spark, [])).isEmpty()


def test_rejects_min_words_too_small_for_seeds():
    with pytest.raises(ValueError):
        RepeatedPassages(min_words=20)


def test_sample_documents(spark, sample_dir):
    texts = dict(rows(read_table(spark, sample_dir, "documents"), "doc_id", "text"))
    check_sound_and_complete(texts, rows(repeated_passages(spark, sample_dir)))
