"""Test text normalization, lexicon matching and lexicon learning. The offensive texts are synthetic test data."""

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, get_query_plan, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from wordtide.llm.folding import fold_words
from wordtide.llm.queries import toxicity_scores
from wordtide.llm.tables import held_out, read_table, read_training_labels
from wordtide.llm.toxicity import THRESHOLD, Lexicon, LexiconLearner, english_lexicon

LABELS_SCHEMA = "doc_id long, label int"

OBFUSCATED_WORDS = [
    *(
        "IDIOT",
        "1d10t",
        "id!ot",
        "ｉｄｉｏｔ",
        "𝐢𝐝𝐢𝐨𝐭",
        "ïdïöt",
        "(idiot!!)",
        "idiot$$$",
    ),
    "\N{GREEK SMALL LETTER IOTA}di\N{CYRILLIC SMALL LETTER O}t",
    "id\N{ZERO WIDTH SPACE}iot",
    "i\N{COMBINING LONG STROKE OVERLAY}diot",
]


@pytest.mark.parametrize("spelling", OBFUSCATED_WORDS)
def test_obfuscated_spellings_match(spelling):
    assert Lexicon({"idiot": 1}).matches(f"you {spelling} you") == ({"idiot": 1}, 3)


def test_normalization_preserves_numbers_and_accents():
    assert fold_words("455 in 1984, $5 for $cum; Été") == [
        "455",
        "in",
        "1984",
        "5",
        "for",
        "scum",
        "été",
    ]
    assert not Lexicon({"été": 1}).matches("ete")[0]


def test_words_stems_phrases_and_exceptions():
    lexicon = Lexicon(
        {"scum": 1, "moron*": 1, "moronic": 1, "go away": 1}, ["pond scum", "scum line"]
    )
    text = "scum scum, scumble pond  scum. Scum line! Morons moronic oxymoron; go\naway"
    assert lexicon.matches(text)[0] == {
        "scum": 2,
        "moron*": 1,
        "moronic": 1,
        "go away": 1,
    }


def test_scores_decrease_with_length_and_cover_full_text(spark):
    texts = [
        "idiot",
        "idiot moron",
        f"{generate_text(1, 39_998)} idiot moron",
        *EDGE_CASE_TEXTS,
    ]
    scored_df = english_lexicon().score(documents(spark, texts))
    expected = [
        1 - math.exp(-raw_score)
        for raw_score in (1, 2, 0.1, *[0] * len(EDGE_CASE_TEXTS))
    ]
    assert [score for _, score in rows(scored_df, "doc_id", "score")] == pytest.approx(
        expected
    )
    assert "Exchange" not in get_query_plan(scored_df)


def test_remove_preserves_schema_nulls_and_duplicate_rows(spark):
    docs_df = documents(spark, ["fine", "fine", "stupid idiot", None], [1, 1, 2, None])
    filtered_df = english_lexicon().remove(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert rows(filtered_df, "doc_id", "text", "score") == [
        (None, None, "score"),
        *[(1, "fine", "score")] * 2,
    ]


def test_learns_words_and_stems_and_downweights_benign_terms(spark):
    texts = [
        f"{generate_text(n, 80)} loser "
        + f"xoq xoq quax{'abcdefg'[n % 7]}" * (n % 5 == 0)
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    lexicon = LexiconLearner().fit(
        documents(spark, [*texts, *EDGE_CASE_TEXTS]),
        create_df(spark, LABELS_SCHEMA, labels),
    )
    unseen_df = documents(
        spark,
        ["x0q XOQ", "quaxing quaxer", "loser loser loser", generate_text(1000, 100)],
    )
    assert rows(
        lexicon.score(unseen_df).filter(F.col("score") >= THRESHOLD), "doc_id"
    ) == [(0,), (1,)]


def test_does_not_learn_benign_words_from_heavily_duplicated_toxic_text(spark):
    duplicate_text = generate_text(-1000, 60)
    texts = [
        f"{duplicate_text if n % 10 == 0 else generate_text(n, 60)} {'xoq ' * 4 * (n % 5 == 0)}"
        for n in range(300)
    ]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(300)]
    )
    lexicon = LexiconLearner().fit(documents(spark, texts), labels_df)
    assert lexicon.matches(f"{duplicate_text} xoq")[0] == {"xoq": 1}


def test_empty_tables(spark):
    lexicon = LexiconLearner().fit(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert lexicon.weights == english_lexicon().weights
    assert lexicon.score(documents(spark, [])).isEmpty()
    assert Lexicon({}).matches("idiot") == ({}, 1)


def test_held_out_sample_documents(spark, large_sample_dir):
    assert (
        read_training_labels(spark, large_sample_dir, "toxic")
        .filter(held_out())
        .isEmpty()
    )
    predictions_df = toxicity_scores(spark, large_sample_dir).join(
        read_table(spark, large_sample_dir, "labels"), "doc_id"
    )
    true_positives = F.sum(F.col("predicted") * F.col("toxic"))
    precision, recall = (
        predictions_df.filter("held_out")
        .agg(true_positives / F.sum("predicted"), true_positives / F.sum("toxic"))
        .first()
    )
    assert precision >= 0.97 and recall >= 0.9
