"""Test the shuffle volume of crosspost linking, and that a skipped unique title is linked once a match arrives."""

from random import Random

from tests.helpers import timestamp_at, rows, measure_shuffle_write, table
from wordtide.streaming.crossposts import Crossposts

MIDNIGHT = timestamp_at(days=1).replace(hour=0, minute=0, second=0).timestamp()


def make_submission(
    post_id: int, community: str | None, title: str | None, offset_seconds: float | None
) -> dict:
    created_utc = None if offset_seconds is None else MIDNIGHT + offset_seconds
    return dict(
        post_id=post_id, community=community, title=title, created_utc=created_utc
    )


def test_unique_titles_are_shuffled_only_for_storage(spark, tmp_path):
    # Use random hex titles so that compression does not hide the shuffle size.
    rng = Random(5)
    submissions = [
        make_submission(n, f"c{n % 7}", rng.randbytes(200).hex(), n)
        for n in range(2000)
    ]
    submissions.append(make_submission(2000, "elsewhere", submissions[0]["title"], 60))
    job = Crossposts(spark, str(tmp_path))
    _, shuffle_bytes = measure_shuffle_write(
        spark,
        lambda: job.store(job.transform(table(spark, "submissions", submissions)), 0),
    )
    assert rows(job.result()) == [(2000, 0, 60.0)]
    assert shuffle_bytes < 3 * sum(len(row["title"]) for row in submissions)


def test_unmatched_post_links_to_late_arriving_source_despite_nulls_and_duplicates(
    spark, tmp_path
):
    edge_cases = [
        make_submission(3, "a", None, 1),
        make_submission(4, "b", None, 2),
        make_submission(5, "a", " ", 1),
        make_submission(6, "b", "", 2),
    ]
    edge_cases += [
        make_submission(7, None, "tide", -20),
        make_submission(8, "c", "tide", None),
        make_submission(9, "a", "own", 1),
        make_submission(9, "b", "own", 2),
    ]
    job = Crossposts(spark, str(tmp_path))
    job.store(
        job.transform(
            table(
                spark,
                "submissions",
                [make_submission(1, "a", "Tide", 10), *edge_cases] * 2,
            )
        ),
        0,
    )
    assert rows(job.result()) == []
    job.store(
        job.transform(
            table(
                spark,
                "submissions",
                [make_submission(2, "b", " tide ", -10), *edge_cases],
            )
        ),
        1,
    )
    assert rows(job.result()) == [(1, 2, 20.0)]
