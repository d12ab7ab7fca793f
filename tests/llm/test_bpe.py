"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import create_df, get_query_plan, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from wordtide.llm.bpe import DEFAULT_PATTERN, DEFAULT_RANKS, Tokenizer
from wordtide.llm.queries import token_digests
from wordtide.llm.tables import read_table

SPACES = " \n\t\r\x0b\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}"
FRAGMENTS = [
    *SPACES,
    *"\x00.!1a'é日🙂½",
    "  ",
    "'s",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
]


def make_tiktoken_encoding(
    ranks: dict[bytes, int], pattern: str = DEFAULT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS).read_bytes().splitlines()
    return make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_matches_tiktoken_on_mixed_whitespace_and_scripts(tokenizer, library, texts):
    assert tokenizer.encode_texts(
        pa.array(texts)
    ).to_pylist() == library.encode_ordinary_batch(texts)


def test_matches_tiktoken_across_pretoken_lengths(tokenizer, library):
    letters = generate_text(0, 20_000).replace(" ", "")
    lengths = [*range(70), 127, 128, 129, 511, 512, 513, 20_000]
    texts = [
        text[:length]
        for text in (letters, "a" * 20_000, "=" * 600, " " * 600, "12" * 300)
        for length in lengths
    ]
    assert tokenizer.encode_texts(
        pa.array(texts)
    ).to_pylist() == library.encode_ordinary_batch(texts)


def test_matches_tiktoken_with_shuffled_vocabulary_and_custom_pattern():
    rng = random.Random(0)
    tokens = sorted(
        {"".join(rng.choices("ab ", k=rng.randint(2, 5))).encode() for _ in range(80)}
    )
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    texts = [
        "".join(rng.choices("ab ", k=length)) for length in [*range(1, 60), 700] * 3
    ]
    expected = make_tiktoken_encoding(ranks, ".+").encode_ordinary_batch(texts)
    assert Tokenizer(ranks, ".+").encode_texts(pa.array(texts)).to_pylist() == expected


def test_edge_case_rows_round_trip_without_shuffle(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000), "twice", "twice"]
    ids = [None, *range(len(texts) - 3), 99, 99]
    decoded_df = tokenizer.decode(tokenizer.encode(documents(spark, texts, ids)))
    assert rows(decoded_df) == [
        (doc_id, (text or "").encode()) for doc_id, text in zip(ids, texts, strict=True)
    ]
    assert "Exchange" not in get_query_plan(decoded_df)


def test_invalid_bytes_are_replaced(spark, tokenizer):
    # The text is deliberately invalid UTF-8.
    docs_df = create_df(spark, "doc_id long, text binary", [(1, b"a\xffb")]).withColumn(
        "text", F.col("text").cast("string")
    )
    assert rows(tokenizer.round_trip(docs_df), "decoded") == [
        ("a\N{REPLACEMENT CHARACTER}b".encode(),)
    ]


def test_unknown_ids_decode_to_null(spark, tokenizer):
    encoded_df = create_df(
        spark,
        "doc_id long, ids array<int>",
        enumerate([[64, 65], [], None, [64, None], [-1], [10**6]]),
    )
    assert rows(tokenizer.decode(encoded_df)) == list(
        enumerate([b"ab", b"", None, None, None, None])
    )


def test_empty_table(spark, tokenizer):
    assert tokenizer.round_trip(documents(spark, [])).isEmpty()


def test_token_digests_match_tiktoken_on_sample_data(spark, sample_dir, library):
    expected = []
    for doc_id, text in rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows(token_digests(spark, sample_dir)) == expected
