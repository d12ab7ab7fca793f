"""Generators for small pseudo-word corpora. All text, including the corrupted samples, is synthetic test data."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprtvz" for vowel in "aeiouü"]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "score",
    "label",
    "spans",
    "start",
    "source",
    "component",
    "count",
    "ids",
    "anchors",
    "rest",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\x00",
    "ünï 日本語のテキスト 🙂🙂 é",
    "ha " * 700,
    "a" * 3000,
]


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply ``num_edits`` word substitutions, insertions or deletions at random positions."""
    rng, tokens = random.Random(seed), text.split()
    for i in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(tokens)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        tokens[position : position + num_deleted] = [f"edit{seed}x{i}"] * num_inserted
    return " ".join(tokens)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with extra columns to test name collisions. IDs count up from 0 by default."""
    pairs = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return create_df(spark, "doc_id long, text string", pairs).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )
