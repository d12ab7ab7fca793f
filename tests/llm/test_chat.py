"""Tests for chat formatting, using hand-written expected output and round trips. All turns are synthetic."""

import random

from pyspark.sql import functions as F

from tests.helpers import create_df, get_query_plan, rows
from wordtide.llm.chat import (
    PARTS_TYPE,
    ChatFormatter,
    parse_turns,
    text_parts,
    extract_trained_text,
)

MESSAGES_SCHEMA = f"conv_id long, turn long, role string, parts {PARTS_TYPE}"
CONTROL_TOKEN_FRAGMENTS = [
    "<",
    "[",
    "\\",
    "|",
    "s>",
    "/s>",
    "</s>",
    "<s>",
    "INST]",
    "[/INST]",
    "<|content|>",
    "<|part|>",
    "$1",
    "🙂\n",
]


def text(value: str | None) -> dict:
    return {"type": "text", "text": value}


def make_text_messages(spark, turns):
    messages_df = create_df(
        spark, "conv_id long, turn long, role string, text string", turns
    )
    conflicting_columns = {
        name: F.lit(name)
        for name in ("chunk", "conversation", "segments", "origin", "count")
    }
    return messages_df.withColumns(
        {"parts": text_parts(F.col("text")), **conflicting_columns}
    )


def parse_formatted_chats(formatted_df) -> list[tuple]:
    columns = parse_turns(F.col("formatted")), extract_trained_text(
        F.col("formatted"), F.col("loss_spans")
    )
    parsed_rows = rows(formatted_df.select("conv_id", "chunk", *columns))
    return [
        (conv_id, chunk, list(map(tuple, turns)), trained_text)
        for conv_id, chunk, turns, trained_text in parsed_rows
    ]


def test_media_parts_become_ordered_placeholders_with_token_counts(spark):
    image = dict(type="image", uri="a.png", width=57, height=28)
    question = [text("See"), image, dict(type="audio", uri="b.wav", seconds=2.01)]
    answer = [
        text("é"),
        text("<s>"),
        dict(type="document", uri="c.pdf", pages=3),
        dict(type="other", text="end"),
        None,
    ]
    invalid_size_parts = [
        dict(type="image", width=-5),
        dict(type="audio", seconds=float("nan")),
    ]
    messages_df = create_df(
        spark,
        MESSAGES_SCHEMA,
        [
            (1, 1, "assistant", answer),
            (1, 0, "user", question),
            (2, 0, "user", invalid_size_parts),
        ],
    )
    result_df = ChatFormatter().format(messages_df)
    (*_, formatted, spans, attachments, token_count), invalid_size_row = rows(result_df)

    assert formatted == (
        "<s>user<|content|>See<|image|><|audio|></s>"
        "<s>assistant<|content|>é<|part|><\\s><|document|>end<|part|></s>"
    )
    assert [formatted[start:end] for start, end in spans] == ["é", "<\\s>", "end", ""]
    expected = [
        ("image", "a.png", 3),
        ("audio", "b.wav", 51),
        ("document", "c.pdf", 768),
    ]
    assert list(map(tuple, attachments)) == [
        (*part, formatted.index(f"<|{part[0]}|>")) for part in expected
    ]
    assert (token_count, invalid_size_row[-1]) == (822, 2)
    assert not any(
        operator in get_query_plan(result_df) for operator in ("Python", "Arrow")
    )


def test_text_and_roles_with_control_tokens_round_trip(spark):
    rng = random.Random(0)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(CONTROL_TOKEN_FRAGMENTS, k=rng.randrange(5)))

    turns = [
        (
            rng.choice(["assistant", make_adversarial_text()]),
            make_adversarial_text(),
            make_adversarial_text(),
        )
        for _ in range(3000)
    ]
    messages = [
        (n // 3, n % 3, role, [text(first), text(second)])
        for n, (role, first, second) in enumerate(turns)
    ]
    expected_turns = [(role, first + second) for role, first, second in turns]
    conversations = [expected_turns[start : start + 3] for start in range(0, 3000, 3)]
    assert parse_formatted_chats(
        ChatFormatter().format(create_df(spark, MESSAGES_SCHEMA, messages[::-1]))
    ) == [
        (
            conv_id,
            0,
            conv_turns,
            "".join(content for role, content in conv_turns if role == "assistant"),
        )
        for conv_id, conv_turns in enumerate(conversations)
    ]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "\\" * 200_000 + "<" * 200_000
    turns = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 1, None, None),
    ]
    messages_df = make_text_messages(
        spark, [*turns, (None, 5, "assistant", long_text), (None, 2, "assistant", None)]
    )
    assert parse_formatted_chats(ChatFormatter().format(messages_df)) == [
        (None, 0, [("assistant", ""), ("assistant", long_text)], long_text),
        (
            1,
            0,
            [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
            "",
        ),
    ]
    null_parts_df = create_df(spark, MESSAGES_SCHEMA, [(1, 0, "user", None)])
    assert parse_formatted_chats(ChatFormatter().format(null_parts_df)) == [
        (1, 0, [("user", "")], "")
    ]


def test_long_conversation_is_chunked_without_data_loss(spark, at_scale):
    turns = [
        (None, min(n, 40) * 1000, "assistant", f"{min(n, 40)},") for n in range(95)
    ]
    chunks = parse_formatted_chats(
        ChatFormatter(chunk_turns=10).format(
            make_text_messages(spark, [*turns[::-1], (7, 0, "user", "hi")])
        )
    )
    assert [
        (conv_id, chunk, len(chunk_turns)) for conv_id, chunk, chunk_turns, _ in chunks
    ] == [
        *((None, chunk, 10) for chunk in range(9)),
        (None, 9, 5),
        (7, 0, 1),
    ]
    assert "".join(trained_text for *_, trained_text in chunks) == "".join(
        content for *_, content in turns
    )


def test_empty_table(spark):
    assert ChatFormatter().format(make_text_messages(spark, [])).isEmpty()
