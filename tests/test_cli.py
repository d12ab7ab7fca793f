"""Test the jobs end to end through the CLI."""

import pytest

from tests.awkward import write_tables
from tests.helpers import timestamp_at, list_data_files, rows, read_output_text
from wordtide.cli import EXIT_NO_INPUT, main


@pytest.fixture
def run(spark, tmp_path):
    submission = dict(
        post_id=1,
        community="news",
        fetched_at=timestamp_at(),
        title="The tide, the TIDE!",
        selftext="rises",
    )
    # Every job must accept NaN as this package serializes it.
    submission["upvote_ratio"] = float("nan")
    write_tables(
        tmp_path / "data",
        submissions=[submission],
        communities=[dict(entry_no=1, community="News")],
    )
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_stage_by_stage(spark, tmp_path, run):
    assert run("report --history ~/history --output ~/report") == EXIT_NO_INPUT
    for command in [
        "publish --data ~/data --topic ~/topic --skipped ~/skipped",
        "land --topic ~/topic --folder ~/zones",
        "convert --raw ~/zones/raw --history ~/history --rejects ~/rejects --run-at 2025-03-01T10:00",
        "report --history ~/history --output ~/report",
        "crawl --raw ~/zones/raw --table landed --output ~/crawled",
        "backfill --history ~/history --output ~/daily --stop-words tide --first-day 2025-03-01",
        "withdraw --history ~/history --output ~/cleaned --bodies rises",
        "compact --history ~/history --output ~/compacted",
    ]:
        assert run(command) == 0
    assert read_output_text(tmp_path / "report") == "tide,2\nrises,1\n"
    assert rows(spark.table("landed"), "title") == [("The tide the TIDE",)]
    assert rows(spark.read.parquet(str(tmp_path / "daily")), "word", "count") == [
        ("rises", 1),
        ("the", 2),
    ]
    assert spark.read.parquet(str(tmp_path / "cleaned")).isEmpty()
    assert len(list_data_files(tmp_path / "compacted/batch_day=2025-03-01")) == 1


def test_end_to_end_pipelines(tmp_path, run):
    assert (
        run(
            "run --data ~/data --topic ~/topic --folder ~/flow --stop-words the --stop-words rises"
        )
        == 0
    )
    assert (
        run(
            "refresh --topic ~/topic --folder ~/refresh --once --stop-lists ~/data/stop_lists.parquet"
        )
        == 0
    )
    assert read_output_text(tmp_path / "flow/report") == "tide,2\n"
    assert read_output_text(tmp_path / "refresh/report") == "the,2\ntide,2\nrises,1\n"


def test_named_queries(spark, tmp_path, run, capsys):
    assert run("list") == 0
    assert "trending_keywords" in capsys.readouterr().out
    assert run("query tokenize --data ~/data --save-to ~/tokens") == 0
    assert rows(spark.read.parquet(str(tmp_path / "tokens")), "tokens") == [
        ("the tide the tide rises",)
    ]
