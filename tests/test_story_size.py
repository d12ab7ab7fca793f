"""Scalability tests for story tracking on high-volume days."""

from datetime import date
from pathlib import Path
from random import Random

from tests.helpers import create_df, rows, measure_shuffle_write
from wordtide.operators.keywords import StopWords
from wordtide.storage import configured, get_shared_folder, stored
from wordtide.streaming.stories import StoryTracker

DAY = date(2025, 3, 1)


def test_shuffle_stays_bounded_for_frequent_words_with_low_cooccurrence(
    spark, tmp_path
):
    rng, links = Random(0), []
    posts_by_word = {f"word{n:03}": rng.sample(range(3000), 100) for n in range(200)}
    posts_by_word["word200"] = posts_by_word["word000"]
    mentions = [
        (DAY, post_id, word, len(post_ids))
        for word, post_ids in posts_by_word.items()
        for post_id in post_ids
    ]
    mentions_df = stored(
        create_df(spark, "day date, post_id long, node string, holders long", mentions)
    )
    tracker = StoryTracker(spark, str(tmp_path), StopWords())
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_rows, _ = measure_shuffle_write(
            spark, lambda: links.extend(rows(tracker._links(mentions_df)))
        )
    assert links == [("word000", "word200")]
    assert 0 < shuffled_rows < 10 * len(mentions)


def test_micro_batch_leaves_no_temporary_copy_of_mentions(spark, tmp_path):
    row_count = 100_000
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    batch_df = spark.range(row_count).selectExpr(
        f"DATE '{DAY}' AS day", "id AS post_id", "string(id % 50) AS word"
    )
    existing_dirs = set(shared_dir.iterdir())
    StoryTracker(spark, str(tmp_path), StopWords()).store(batch_df, 0)
    leftover_sizes = [
        file.stat().st_size
        for folder in set(shared_dir.iterdir()) - existing_dirs
        for file in folder.rglob("part-*")
    ]
    assert sum(leftover_sizes) < row_count
