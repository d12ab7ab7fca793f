"""Tests for text cleaning and tokenization, using fixed cases and property-based checks against a Python reference."""

import re
import string
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df, rows
from wordtide.functions import text
from wordtide.operators.keywords import (
    StopWords,
    count_keywords,
    count_keywords_and_posts,
    extract_keyword_lists,
)
from wordtide.plans.trends.phrases import extract_phrases

# Raw input, sanitized text, tokens from the sanitized text, tokens from the raw input.
CASES = [
    ("Hello, World!", "Hello World", ["hello", "world"], ["hello", "world"]),
    ("a , b", "a b", ["a", "b"], ["a", "b"]),
    ("a - b", "a  b", ["a", "b"], ["a", "b"]),
    ("- x -", " x ", ["x"], ["x"]),
    ("1,000.5", "10005", [], []),
    ("don't", "dont", ["dont"], ["don", "t"]),
    ("C++ vs C#", "C vs C", ["c", "vs", "c"], ["c", "vs", "c"]),
    ("café naïve", "caf nave", ["caf", "nave"], ["café", "naïve"]),
    ("one\ntwo\t x", "one two x", ["one", "two", "x"], ["one", "two", "x"]),
    ("one\\ntwo", "onentwo", ["onentwo"], ["one", "ntwo"]),
    ("a\xa0b\x1fc\u200bd", "a b cd", ["a", "b", "cd"], ["a", "b", "c", "d"]),
    ("https://x.io/a_b", "httpsxioab", ["httpsxioab"], ["https", "x", "io", "a_b"]),
    (
        "python3 3d snake_case a_1",
        "python3 3d snakecase a1",
        ["snakecase"],
        ["snake_case"],
    ),
    ("日本語 x² a٣", " x a", ["x", "a"], ["日本語", "x²"]),
    (None, "", [], []),
]

# Python and Java support different Unicode versions, so only generate characters whose category matches Unicode 3.2.
STABLE_UNICODE_CHARS = st.characters(codec="utf-8").filter(
    lambda char: unicodedata.ucd_3_2_0.category(char)
    == unicodedata.category(char)
    != "Cn"
)
TEXTS = st.lists(
    st.text(
        st.sampled_from("aZ9_ ,\\n\n\t\x1c\x85\u2003²é") | STABLE_UNICODE_CHARS,
        max_size=30,
    ),
    min_size=20,
)


def evaluate(spark, texts, *functions):
    input_df = create_df(spark, "text string", [(value,) for value in texts])
    return [
        tuple(row)
        for row in input_df.select(
            *(function("text") for function in functions)
        ).collect()
    ]


def test_sanitizes_and_tokenizes_fixed_cases(spark):
    actual = evaluate(
        spark,
        [case[0] for case in CASES],
        text.sanitize,
        text.sanitized_words,
        text.words,
    )
    assert actual == [case[1:] for case in CASES]


def test_line_breaks_are_replaced_with_spaces(spark):
    assert evaluate(spark, ["a\\nb\nc\\d", "\\\\n"], text.flatten_breaks) == [
        ("a b c d",),
        ("  ",),
    ]


@given(TEXTS)
@settings(max_examples=15, deadline=None, derandomize=True, database=None)
def test_arbitrary_text_matches_python_reference(spark, texts):
    def compute_expected(value: str) -> tuple:
        collapsed = " ".join(value.replace(",", "").split())
        sanitized = "".join(
            char
            for char in collapsed
            if char in string.ascii_letters + string.digits + " "
        )
        tokens = re.findall(r"\w+", value.lower())
        words = [token for token in tokens if not any(map(str.isdecimal, token))]
        return (
            sanitized,
            [word for word in sanitized.lower().split() if word.isalpha()],
            words,
        )

    assert evaluate(
        spark, texts, text.sanitize, text.sanitized_words, text.words
    ) == list(map(compute_expected, texts))


def test_long_texts_are_not_truncated(spark):
    posts_df = create_df(
        spark,
        "title string, text_content string",
        [("x" * 300_000, "echo " * 100_000 + "last")],
    )
    assert rows(count_keywords(posts_df, StopWords())) == [
        ("echo", 100_000),
        ("last", 1),
        ("x" * 300_000, 1),
    ]


def test_stop_words_match_exactly_as_written(spark):
    posts_df = create_df(
        spark, "title string, text_content string", [("The cat and a dog", "don't")]
    )
    stop_words = StopWords.parse("the, cat,And", None, "a,,don't,') OR ('")
    assert rows(count_keywords(posts_df, stop_words), "word") == [
        ("and",),
        ("cat",),
        ("dog",),
        ("don",),
        ("t",),
    ]


def test_null_stop_word_is_ignored(spark):
    posts_df = create_df(
        spark, "title string, text_content string", [("the cat", None)]
    )
    assert rows(count_keywords(posts_df, StopWords.of([None, "the"]))) == [("cat", 1)]
    assert rows(count_keywords(posts_df, StopWords.for_language("english"))) == [
        ("cat", 1)
    ]


def test_occurrences_and_posts_are_counted_separately(spark):
    posts_df = create_df(
        spark,
        "title string, text_content string",
        [("a a", "a b"), ("a", None), (None, None)],
    )
    assert rows(count_keywords_and_posts(posts_df, StopWords())) == [
        ("a", 4, 2),
        ("b", 1, 1),
    ]


@pytest.mark.usefixtures("at_scale")
def test_stop_word_table_preserves_keyword_order_and_posts_without_keywords(spark):
    stop_words = StopWords.from_lists(create_df(spark, "entries string", [("the,a",)]))
    posts_df = create_df(
        spark,
        "post_id bigint, title string, text_content string",
        [(1, "z the y", "a x z"), (2, "the", "")],
    )
    assert stop_words.table is not None
    assert rows(extract_keyword_lists(posts_df, stop_words)) == [
        (1, ["z", "y", "x", "z"]),
        (2, []),
    ]


def test_phrases_do_not_span_filtered_tokens_or_title_boundary(spark):
    posts_df = create_df(
        spark, "title string, text_content string", [("a, b - c the d", "e v2 f g")]
    )
    assert rows(extract_phrases(posts_df, StopWords.of(["the"]))) == [
        (2, "a b"),
        (2, "b c"),
        (2, "f g"),
        (3, "a b c"),
    ]
