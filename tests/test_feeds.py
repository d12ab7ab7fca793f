"""Tests for feed selection and publishing."""

import json
import math

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import timestamp_at, create_df, rows, table
from wordtide.operators import feeds
from wordtide.plans.ingest.polls import get_newest_per_poll
from wordtide.plans.ingest.publishing import publish_newest
from wordtide.schema import MESSAGE_SCHEMA, POST_FIELDS
from wordtide.sources.history import ParquetTable
from wordtide.sources.transport import (
    FolderTransport,
    KafkaTransport,
    from_kafka_records,
    to_kafka_records,
)

POSTS = [
    (1, "a", 10.0),
    (2, "a", 20.0),
    (3, "A", 20.0),
    (4, "b", 5.0),
    (5, "b", math.nan),
    (6, "b", None),
]
FETCHES = [
    dict(
        post_id=post_id,
        community=name,
        created_utc=created,
        title=f"post {post_id}",
        fetched_at=timestamp_at(),
    )
    for post_id, name, created in POSTS
]


def listed(spark, *names):
    return create_df(spark, "entry_no bigint, community string", list(enumerate(names)))


def test_newest_posts_break_ties_by_id_and_sort_missing_timestamps_last(spark):
    newest_df = feeds.get_newest_per_community(table(spark, "submissions", FETCHES), 2)
    assert rows(newest_df, "post_id", "rank") == [(2, 1), (3, 2), (4, 1), (5, 2)]


def test_duplicates_do_not_count_toward_poll_limit(spark):
    polled_df = get_newest_per_poll(
        table(spark, "submissions", FETCHES * 3), listed(spark, "a"), n=2
    )
    assert rows(polled_df, "post_id") == [(2,), (3,)]


def test_community_listed_twice_does_not_duplicate_rows(spark):
    selected_df = feeds.select_listed(
        table(spark, "submissions", FETCHES), listed(spark, "a", "A", " b")
    )
    assert rows(selected_df, "post_id") == [(1,), (2,), (3,)]


def test_union_feeds_matches_columns_by_name_and_keeps_duplicates(spark):
    first_df = create_df(spark, "a int, b string", [(1, "x")])
    second_df = create_df(spark, "b string, a int", [("x", 1)])
    assert rows(feeds.union_feeds(first_df, second_df, first_df)) == [(1, "x")] * 3


def test_publish_is_idempotent_and_reports_all_missing_feeds(spark, tmp_path, caplog):
    topic = FolderTransport(str(tmp_path / "topic"))
    skipped_table = ParquetTable(spark, str(tmp_path / "skipped"))
    missing_feeds = [f"gone{number:03}" for number in range(250)]
    for _ in range(2):
        publish_newest(
            table(spark, "submissions", FETCHES),
            listed(spark, "a", *missing_feeds),
            topic,
            "run",
            skipped_table,
            1,
        )
    (message,) = (
        json.loads(payload) for (payload,) in rows(topic.read(spark), "payload")
    )
    assert tuple(message) == POST_FIELDS
    assert (message["title"], message["score"]) == ("post 2", None)
    assert rows(spark.read.parquet(skipped_table.folder).distinct(), "community") == [
        (name,) for name in missing_feeds
    ]
    assert "Skipped 250" in caplog.text


def test_offsets_are_contiguous_after_failed_publish(spark, tmp_path, monkeypatch):
    def publish(delivery_id: str, *messages: tuple) -> None:
        topic.publish(
            create_df(spark, "partition_no int, place int, payload string", messages),
            delivery_id,
            ["place"],
        )

    topic = FolderTransport(str(tmp_path))
    publish("first", (0, 2, ""), (0, 1, None), (3, 1, "two\r\nlines"))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(DataFrameWriter, "json")
        publish("retried", (0, 1, "late"))
    publish("second", (0, 1, "early"))
    publish("retried", (0, 1, "late"))
    assert rows(
        topic.read(spark), "partition_no", "offset_no", "message_id", "payload"
    ) == [
        *(
            (0, offset, offset, payload)
            for offset, payload in enumerate([None, "", "early", "late"])
        ),
        (3, 0, 3 << 48, "two\r\nlines"),
    ]


def test_kafka_records_preserve_partition_and_order(spark):
    messages_df = create_df(
        spark,
        "partition_no bigint, place int, payload string",
        [(1, 2, "b"), (1, 1, "a")],
    )
    assert list(map(tuple, to_kafka_records(messages_df, ["place"]).collect())) == [
        ("a", 1),
        ("b", 1),
    ]
    assert to_kafka_records(messages_df.select("payload")).columns == ["value"]


def test_kafka_connection_options():
    # The broker address and credentials are dummy values.
    transport = KafkaTransport("broker.example:9094", "posts", "reader", 'pa"ss\\')
    assert transport.connection_options() == {
        "kafka.bootstrap.servers": "broker.example:9094",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "SCRAM-SHA-512",
        "kafka.sasl.jaas.config": "org.apache.kafka.common.security.scram.ScramLoginModule required "
        'username="reader" password="pa\\"ss\\\\";',
    }
    assert 'pa"ss' not in repr(transport)
    assert list(
        KafkaTransport("broker.example:9092", "posts").connection_options()
    ) == ["kafka.bootstrap.servers"]


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    messages_df = from_kafka_records(
        create_df(
            spark,
            schema,
            [("é".encode(), 0, 7, timestamp_at()), (None, 1, 7, timestamp_at())],
        )
    )
    assert messages_df.schema == MESSAGE_SCHEMA
    assert rows(messages_df, "message_id", "payload") == [(7, "é"), (2**48 + 7, None)]
