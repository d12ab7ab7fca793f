"""Tests for writing, reading, converting and crawling CSV files. The malformed files are synthetic."""

import csv
from datetime import date
from io import StringIO
from random import Random

import pytest

from tests.awkward import to_csv_record
from tests.helpers import (
    timestamp_at,
    list_data_files,
    create_df,
    get_query_plan,
    rows,
    table,
    read_output_text,
)
from wordtide.plans.ingest.conversion import convert_raw_zone
from wordtide.plans.ingest.crawler import Crawler, RawZone
from wordtide.schema import POST_FIELDS
from wordtide.sources.catalog import CrawledTable
from wordtide.sources.history import ParquetTable
from wordtide.sources.raw_files import read_csv_files, read_records
from wordtide.sources.snapshot import Snapshot, csv_writer, read_csv
from wordtide.storage import configured

HEADER = ",".join(POST_FIELDS)


def generate_adversarial_texts(count: int) -> list[str]:
    rng = Random(1)
    fragments = [
        '"',
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "#",
        "a",
        "null",
        "é",
        "\t",
        "\x00",
        "\ufeff",
        "\u2028",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(count)]


def write_file(path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def make_records_df(spark, *files: list[str]):
    records = [
        (file_id, record_no, text)
        for file_id, file in enumerate(files)
        for record_no, text in enumerate(file)
    ]
    return create_df(
        spark, "file_id bigint, record_no bigint, record_text string", records
    )


def crawl(records_df, table_name: str, folder: str):
    return Crawler(records_df.sparkSession, table_name, folder).crawl(
        RawZone.of_records(records_df)
    )


def get_file_mtimes(folder) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_snapshot_writes_plain_csv_to_run_partition(spark, tmp_path):
    post = {
        "title": " a  b ",
        "score": 3,
        "created_utc": 1712334626.0,
        "is_video": False,
    }
    Snapshot(spark, str(tmp_path)).replace(
        table(spark, "post_history", [post]), "2024-04-05_16-30-26"
    )
    assert (
        read_output_text(tmp_path / "snapshot/run=2024-04-05_16-30-26")
        == f"{HEADER}\n a  b ,3,,1712334626.0,,,,,,false\n"
    )


def test_new_run_overwrites_snapshot_and_preserves_sibling_files(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path))
    write_file(tmp_path / "notes.txt", "kept")
    for title, run_label, delivery_id in [
        ("old", "one", 0),
        ("a", "two", 1),
        ("broken", "two", 2),
        ("b", "two", 2),
    ]:
        snapshot.deliver(
            table(spark, "post_history", [{"title": title}]), run_label, delivery_id
        )
    assert rows(snapshot.read(), "title", "text_content") == [("a", ""), ("b", "")]
    assert (tmp_path / "notes.txt").exists()


def test_csv_round_trips_arbitrary_text_with_standard_quoting(spark, tmp_path):
    texts = generate_adversarial_texts(6000)
    expected = list(zip(range(3000), texts[::2], texts[1::2], strict=True))
    posts_df = create_df(spark, "id bigint, title string, body string", expected)
    csv_writer(posts_df.coalesce(1)).save(str(tmp_path / "csv"))
    assert rows(read_csv(spark, str(tmp_path), posts_df.schema)) == expected
    _, *parsed = csv.reader(
        StringIO(read_output_text(tmp_path), newline=""), strict=True
    )
    assert (
        sorted((int(post_id), title, body) for post_id, title, body in parsed)
        == expected
    )


def test_snapshot_reader_rejects_reordered_columns(spark, tmp_path):
    write_file(
        tmp_path / "nested/drifted.csv",
        ",".join(reversed(POST_FIELDS)) + "\n" + "," * 9 + "\n",
    )
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_multiline_records_across_file_splits(spark, tmp_path, line_end):
    texts = generate_adversarial_texts(900)
    records = [
        "a,b,c",
        *(to_csv_record(texts[start : start + 3]) for start in range(0, 900, 3)),
    ]
    write_file(tmp_path / "one.csv", line_end.join(records) + line_end)
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "211",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = rows(read_records(spark, str(tmp_path)), "record_no", "record_text")
    assert [text for _, text in actual] == records


def test_unclosed_quote_does_not_consume_subsequent_records(spark, tmp_path):
    lines = [
        "title,score",
        '"never closed,1',
        "good,2",
        '"two',
        'lines",3',
        "also good,4",
    ]
    write_file(tmp_path / "one.csv", "\n".join(lines))
    expected = [
        *enumerate(lines[:3], start=1),
        (4, '"two\nlines",3'),
        (6, "also good,4"),
    ]
    assert (
        rows(read_records(spark, str(tmp_path)), "record_no", "record_text") == expected
    )


def test_unclosed_quote_does_not_create_spurious_posts(spark, tmp_path):
    titles = [f"good {i}\nphantom,90{i}\nend" for i in range(5)]
    records = [
        "title,score",
        '"never closed,1',
        *(to_csv_record([title, "1"]) for title in titles),
    ]
    write_file(tmp_path / "raw/one.csv", "\n".join(records))
    history, rejects = (
        ParquetTable(spark, str(tmp_path / name)) for name in ("history", "rejects")
    )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "20",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        convert_raw_zone(str(tmp_path / "raw"), history, rejects, timestamp_at())
    assert rows(history.read(), "title") == [(title,) for title in titles]
    assert rows(spark.read.parquet(rejects.folder), "record_text") == [
        ('"never closed,1',)
    ]


def test_single_line_records_are_read_without_shuffle(spark, tmp_path):
    write_file(tmp_path / "one.csv", 'title,score\n"a, ""b""",1\n')
    cells_df = read_csv_files(spark, str(tmp_path)).columns(["title"])
    assert rows(cells_df) == [('a, "b"',)]
    assert "Scan text" in get_query_plan(
        cells_df
    ) and "hashpartitioning" not in get_query_plan(cells_df)


def test_conversion_maps_by_header_quarantines_bad_records_and_preserves_history(
    spark, tmp_path
):
    write_file(
        tmp_path / "raw/a.csv",
        'title,score\n"two\nlines",1\n\n5" disk,2\n"never closed,3\nafter,4\n',
    )
    write_file(
        tmp_path / "raw/deep/b.csv", "score,flair,title\n12.0,x,swapped\ntoo,short\n"
    )
    history, rejects = (
        ParquetTable(spark, str(tmp_path / name), codec="gzip")
        for name in ("history", "rejects")
    )
    history.append(
        table(spark, "post_history", [{"title": "earlier", "batch_at": timestamp_at()}])
    )

    convert_raw_zone(str(tmp_path / "raw"), history, rejects, timestamp_at(hours=1))

    expected = [("after", 4), ("earlier", None), ("swapped", None), ("two\nlines", 1)]
    assert rows(history.read(), "title", "score") == expected
    assert rows(
        spark.read.parquet(rejects.folder), "record_no", "reason", "record_text"
    ) == [
        (3, "wrong_width", "too,short"),
        (4, "empty", ""),
        (5, "badly_quoted", '5" disk,2'),
        (6, "badly_quoted", '"never closed,3'),
    ]
    assert all(".gz." in path.name for path in list_data_files(history.folder))


def test_crawl_resolves_schema_drift_by_name_and_is_idempotent(spark, tmp_path):
    records_df = make_records_df(
        spark, ["n,text", '1,"a,\n""b"'], ["n,text"], ["text,n,N", "c,2,TRUE"]
    )
    crawl(records_df, "crawled", str(tmp_path))
    initial_metadata = rows(spark.sql("DESCRIBE EXTENDED crawled"))
    crawl(records_df, "crawled", str(tmp_path))

    assert rows(spark.sql("DESCRIBE EXTENDED crawled")) == initial_metadata
    assert spark.table("crawled").dtypes == [
        ("n", "bigint"),
        ("text", "string"),
        ("N_", "boolean"),
    ]
    assert rows(spark.table("crawled")) == [(1, 'a,\n"b', None), (2, "c", True)]


def test_crawl_parses_only_new_files_and_rewrites_only_on_type_change(spark, tmp_path):
    crawler = Crawler(spark, "incremental", str(tmp_path / "crawled"))
    parsed_files = []

    def crawl_folder() -> list[tuple]:
        def spy_parse(files_df):
            parsed_files.extend(
                file_id.rpartition("/")[2] for (file_id,) in rows(files_df, "file_id")
            )
            return zone.parse(files_df)

        zone = RawZone.in_folder(spark, str(tmp_path / "raw"))
        parsed_files.clear()
        crawler.crawl(RawZone(zone.files, spy_parse))
        return rows(spark.table("incremental"))

    write_file(tmp_path / "raw/odd [1] 5%/a.csv", "n\n1\n")
    assert crawl_folder() == [(1,)]
    mtimes_before = get_file_mtimes(tmp_path / "crawled")
    assert (crawl_folder(), parsed_files, get_file_mtimes(tmp_path / "crawled")) == (
        [(1,)],
        [],
        mtimes_before,
    )

    write_file(tmp_path / "raw/b.csv", "n,text\n2,x\n")
    assert (crawl_folder(), set(parsed_files)) == ([(1, None), (2, "x")], {"b.csv"})
    mtimes_after = get_file_mtimes(tmp_path / "crawled")
    assert all(
        mtimes_after[path] == mtime
        for path, mtime in mtimes_before.items()
        if path.suffix == ".parquet"
    )

    write_file(tmp_path / "raw/b.csv", "n\n2.25\n")
    assert crawl_folder() == [(1.0,), (2.25,)]


def test_daily_crawls_evolve_schema_and_deprecate_missing_columns_and_tables(
    spark, tmp_path
):
    records_df = make_records_df(
        spark,
        ["kept,retyped,removed", "1,1,x"],
        ["kept,retyped,added", "2,1.5,true"],
        ["unlisted"],
    )
    listing_df = table(
        spark,
        "zone_files",
        [dict(file_id=day, modified_at=timestamp_at(days=3 * day)) for day in (0, 1)],
    )
    changes_df = Crawler(spark, "evolving", str(tmp_path)).crawl_daily(
        RawZone.of_records(records_df), listing_df
    )

    assert [row[1:] for row in rows(changes_df) if row[0] == date(2025, 3, 4)] == [
        ("added", "added", None, "boolean"),
        ("removed", "removed", "string", None),
        ("retyped", "retyped", "bigint", "double"),
    ]
    assert rows(spark.table("evolving")) == [(2, 1.5, True)]
    catalog_table = CrawledTable(spark, "evolving")
    assert (
        catalog_table.deprecated_columns(),
        catalog_table.properties()["deprecated"],
    ) == (["removed"], "false")

    crawl(records_df.limit(0), "evolving", str(tmp_path))
    assert catalog_table.properties()["deprecated"] == "true"


def test_crawl_does_not_overwrite_table_it_did_not_register(spark, tmp_path):
    spark.range(3).write.saveAsTable("foreign_table")
    with pytest.raises(ValueError, match="not registered by a crawl"):
        crawl(make_records_df(spark, ["a", "1"]), "foreign_table", str(tmp_path))
    assert spark.table("foreign_table").count() == 3
