"""Post schemas for each pipeline stage, from the source feed to the history table."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(**field_types: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in field_types.items()])


POST_TYPES: dict[str, DataType] = {
    "title": StringType(),
    "score": LongType(),
    "num_comments": LongType(),
    "created_utc": DoubleType(),
    "upvote_ratio": DoubleType(),
    "award_count": LongType(),
    "number_of_upvotes": LongType(),
    "number_of_downvotes": LongType(),
    "text_content": StringType(),
    "is_video": BooleanType(),
}

# Maps post field names to source feed field names where they differ.
FEED_FIELD_MAPPING = {
    "award_count": "total_awards_received",
    "number_of_upvotes": "ups",
    "number_of_downvotes": "downs",
    "text_content": "selftext",
}

POST_FIELDS = tuple(POST_TYPES)
TEXT_FIELDS = ("title", "text_content")
# Messages and history rows have no post ID, so these fields form a post's natural key.
POST_KEY_FIELDS = ("title", "created_utc")
NUMERIC_FIELDS = tuple(
    name for name, dtype in POST_TYPES.items() if dtype in (LongType(), DoubleType())
)

POST_SCHEMA = build_schema(**POST_TYPES)

SUBMISSION_SCHEMA = build_schema(
    post_id=LongType(),
    community=StringType(),
    **{FEED_FIELD_MAPPING.get(name, name): dtype for name, dtype in POST_TYPES.items()},
    fetched_at=TimestampType(),
)

MESSAGE_SCHEMA = build_schema(
    message_id=LongType(),
    partition_no=LongType(),
    offset_no=LongType(),
    arrived_at=TimestampType(),
    payload=StringType(),
)

STORED_POST_SCHEMA = build_schema(batch_at=TimestampType(), **POST_TYPES)
