"""Tests for cell casting, column mapping and message decoding. The malformed cells and payloads are synthetic."""

import math
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, get_query_plan, rows, table
from wordtide.functions import casts, clock
from wordtide.operators.mapping import apply_mapping
from wordtide.operators.messages import (
    decode_messages,
    encode_posts,
    decode_valid_posts,
)
from wordtide.operators.posts import conform_to_schema
from wordtide.schema import POST_SCHEMA, POST_FIELDS

# Raw cell, then its expected value as bigint, double, boolean and strict boolean.
CELLS = [
    ("12", 12, 12.0, None, None),
    (" +12 ", 12, 12.0, None, None),
    ("1.5", None, 1.5, None, None),
    ("1e3", None, 1000.0, None, None),
    ("-9223372036854775808", -(2**63), -(2.0**63), None, None),
    ("9223372036854775808", None, 2.0**63, None, None),
    ("-INFINITY", None, -math.inf, None, None),
    ("TRUE", None, None, True, True),
    (" true", None, None, True, None),
    ("No", None, None, False, None),
    ("1", 1, 1.0, True, None),
    *(
        (invalid, None, None, None, None)
        for invalid in (
            None,
            "",
            "abc",
            "1_000",
            "1d",
            "0x1p3",
            "inf",
            "7\n",
            "\t7",
            "٣",
        )
    ),
]

# Payload, expected rejection reason, expected bad field.
PAYLOADS = [
    ("{}", None, None),
    (' {"title": null, "extra": {"a": 1, "a": 2}, "Score": "x"}\n', None, None),
    (
        '{"created_utc": 7, "upvote_ratio": 1e999, "score": -9223372036854775808}',
        None,
        None,
    ),
    ('{"score": "7", "score": 7}', None, None),
    ('{"score": 7, "score": "7"}', "mistyped", "score"),
    ('{"is_video": 1, "score": 7.0}', "mistyped", "score"),
    ('{"sc\\u006fre": 1e2}', "mistyped", "score"),
    ('{"award_count": 9223372036854775808}', "mistyped", "award_count"),
    ('{"title": 7}', "mistyped", "title"),
    ('{"title": {"a": 1, "a": 2}}', "mistyped", "title"),
    ('{"created_utc": "NaN"}', "mistyped", "created_utc"),
    ('{"is_video": "true"}', "mistyped", "is_video"),
    *((payload, "empty", None) for payload in (None, "", " \t\r\n")),
    *(
        (payload, "not_object", None)
        for payload in ("null", "7", '""', "true", "[]", '[{"title": "a"}]')
    ),
    *(
        (payload, "malformed", None)
        for payload in ("{bad", "{} x", "{},{}", "{}]", "{'a': 1}", '{"a": 1,}', '"')
    ),
    *(
        (payload, "malformed", None)
        for payload in ('{"score": NaN}', '{"score": 01}', '{"a": "\t"}', "\xa0")
    ),
    *(
        (payload, "malformed", None)
        for payload in ('{},{"closed":1}]', '{"title": "cut\\', '{"a": [', "{}, null")
    ),
]


def test_casts_cells_to_expected_values(spark):
    cell = F.col("cell")
    cast_cols = (
        casts.cast_cell(cell, data_type)
        for data_type in ("bigint", "double", "boolean")
    )
    result_df = create_df(spark, "cell string", [case[:1] for case in CELLS]).select(
        cell, *cast_cols, casts.parse_strict_boolean(cell)
    )
    assert list(map(tuple, result_df.collect())) == CELLS


def test_doubles_round_trip_in_plain_decimal_notation(spark):
    rng = Random(1)
    numbers = [1712334626.0, 0.0005, 0.0]
    numbers += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-30, 30) for _ in range(500)]
    formatted_df = create_df(spark, "x double", [(x,) for x in numbers]).select(
        casts.format_decimal(F.col("x"))
    )
    texts = [text for (text,) in formatted_df.collect()]
    assert texts[:3] == ["1712334626.0", "0.0005", "0.0"]
    assert list(map(float, texts)) == numbers


def test_apply_mapping_selects_renames_and_reports_cast_failures(spark):
    schema = "a string, b string, c bigint, d string"
    cells_df = create_df(
        spark, schema, [("1", "2025-01-02", 3, "x"), ("1.5", "soon", 4, "x")]
    )
    mapping = [
        ("b", "string", "day", "date"),
        ("a", "string", "n", "long"),
        ("c", "bigint", "c", "string"),
    ]
    mapped_df = apply_mapping(cells_df, mapping, failures="failed")
    assert mapped_df.dtypes == [
        ("day", "date"),
        ("n", "bigint"),
        ("c", "string"),
        ("failed", "string"),
    ]
    assert rows(mapped_df, "n", "c", "failed") == [(None, "4", "day,n"), (1, "3", "")]


def test_conform_to_schema_drops_extra_and_fills_missing_columns(spark):
    conformed_df = conform_to_schema(
        create_df(spark, "flair string, score bigint, title string", [("x", 3, None)])
    )
    assert [field.dataType for field in conformed_df.schema] == [
        field.dataType for field in POST_SCHEMA
    ]
    assert conformed_df.first().asDict() == dict.fromkeys(POST_FIELDS) | {
        "title": "",
        "score": 3,
        "text_content": "",
    }


def test_decode_messages_reports_rejection_reason_and_bad_field(spark):
    decoded_df = decode_messages(
        create_df(spark, "payload string", [case[:1] for case in PAYLOADS])
    )
    assert (
        list(map(tuple, decoded_df.select("payload", "reason", "bad_field").collect()))
        == PAYLOADS
    )


def test_message_encoding_round_trips_edge_case_text_and_numbers(spark):
    title = '~"\\u0022 \\" \x00\x1f\r\n\u2028 😀 $1 \\' * 5000
    post = {
        "title": title,
        "text_content": "",
        "created_utc": -math.inf,
        "upvote_ratio": 0.1 + 0.2,
        "score": 2**63 - 1,
    }
    messages_df = encode_posts(table(spark, "post_history", [post]))
    assert '"num_comments":null' in messages_df.first().payload
    assert (
        decode_valid_posts(messages_df, allow_non_finite=True).first().asDict()
        == dict.fromkeys(POST_FIELDS) | post
    )


def test_valid_payload_is_parsed_once(spark, sample_dir):
    plan = get_query_plan(
        decode_valid_posts(
            spark.read.parquet(f"{sample_dir}/post_messages.parquet")
        ).filter("score > 1")
    )
    assert plan.count("from_json(ArrayType(StructType") == 1


@pytest.mark.usefixtures("at_scale")
def test_batch_labels_use_utc_regardless_of_session_timezone(spark):
    timestamps = [
        datetime.fromtimestamp(1712334626, UTC),
        datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
    ]
    labels_df = create_df(
        spark, "moment timestamp", [(ts,) for ts in timestamps]
    ).select(clock.batch_label("moment"))
    assert rows(labels_df) == [("2024-04-05_16-30-26",), ("2025-03-09_02-30-00",)]
    assert rows(labels_df) == [(clock.format_run_label(ts),) for ts in timestamps]
