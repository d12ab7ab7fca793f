"""JSON serialization, deserialization and validation of post messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions import json_values
from wordtide.functions.common import pushdown_barrier
from wordtide.functions.text import or_empty
from wordtide.schema import POST_FIELDS, POST_TYPES


def encode_posts(posts: DataFrame) -> DataFrame:
    """Serialize each post to a JSON ``payload`` containing all ten post fields, including nulls."""
    return posts.select(
        F.to_json(F.struct(*POST_FIELDS), {"ignoreNullFields": "false"}).alias(
            "payload"
        )
    )


def decode_messages(messages: DataFrame, allow_non_finite: bool = False) -> DataFrame:
    """Add the ten post fields to each message, and a rejection ``reason`` if its ``payload`` is not a valid post.

    A valid payload is a single JSON object whose post fields are each missing, null or of the expected type; other
    keys are ignored. The reasons are ``empty``, ``malformed``, ``not_object`` and ``mistyped``. For ``mistyped``,
    ``bad_field`` names the first invalid field. Invalid payloads never fail the job.

    ``allow_non_finite`` also accepts the strings that ``encode_posts`` writes for NaN and infinity.
    """
    payload = F.col("payload")
    parsed = F.col("_parsed")
    tokens = {name: json_values.field_token(parsed, name) for name in POST_FIELDS}
    values = {
        name: json_values.token_value(tokens[name], dtype, allow_non_finite)
        for name, dtype in POST_TYPES.items()
    }
    first_mistyped = F.coalesce(
        *(
            F.when(tokens[name].isNotNull() & F.col(name).isNull(), name)
            for name in POST_FIELDS
        )
    )
    reason = (
        F.when(
            json_values.is_object(parsed),
            F.when(F.col("bad_field").isNotNull(), "mistyped"),
        )
        .when(or_empty(payload).rlike(r"\A[ \t\r\n]*\z"), "empty")
        .when(json_values.is_json(payload), "not_object")
        .otherwise("malformed")
    )
    return (
        messages.withColumn(
            "_parsed", pushdown_barrier(json_values.parse_fields(payload, POST_FIELDS))
        )
        .withColumns(values)
        .withColumn("bad_field", F.when(json_values.is_object(parsed), first_mistyped))
        .select(*messages.columns, reason.alias("reason"), "bad_field", *POST_FIELDS)
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the valid decoded posts, keeping all message columns except ``payload``."""
    return decoded.filter(F.col("reason").isNull()).drop(
        "reason", "bad_field", "payload"
    )


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the invalid decoded messages with their ``reason``, ``bad_field`` and ``payload``."""
    return decoded.filter(F.col("reason").isNotNull()).drop(*POST_FIELDS)


def decode_valid_posts(
    messages: DataFrame, allow_non_finite: bool = False
) -> DataFrame:
    """Decode messages and skip the invalid ones."""
    return accepted(decode_messages(messages, allow_non_finite))
