"""Small edge-case input tables with nulls, ties, boundary values, duplicates and hot keys.

All text is synthetic test data, including the deliberately malformed JSON and CSV.
"""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wordtide.schema import FEED_FIELD_MAPPING, POST_FIELDS
from wordtide.sources.tables import SCHEMAS

# The ten days starting on this date span the North American switch to daylight saving time.
START = datetime(2025, 3, 1, tzinfo=UTC)

SAMPLE_WORDS = "spark Spark rust KAFKA lake tide null NaN the a café 日本語 x² _id v2 ٣a don't 𝒜𝒷 ｚ Жук".split()
SEPARATORS = [
    " ",
    " ",
    " ",
    ", ",
    " - ",
    "\n",
    "\r\n",
    "\r",
    "\\n",
    "\\",
    '"',
    "\xa0",
    "\x1f",
    "\u200b",
    "😀",
]
TITLES = [
    None,
    "",
    "  ",
    "null",
    "title",
    "日本語",
    "Spark lake tide",
    " spark LAKE tide ",
    "rust kafka lake tide",
]
COMMUNITIES = [
    "big",
    "Big",
    "BIG",
    "big",
    "alpha",
    "beta",
    "gamma",
    "delta",
    " edge",
    "",
    "émile",
]
NUMBER_CELLS = [
    None,
    "",
    " ",
    "7",
    " -3 ",
    "+5",
    "007",
    "1.5",
    "12.0",
    ".5",
    "5.",
    "1e3",
    "1E-2",
    "nan",
    "-Infinity",
]
JUNK_CELLS = [
    "inf",
    "1_000",
    "1,250",
    "1d",
    "0x1p3",
    "\t7",
    "7\n",
    "٣",
    "9223372036854775808",
    "1e999",
    "-",
]
BOOLEAN_CELLS = [None, "", "true", "FALSE", " true", "Y", "no", "0", "2", "true\n"]
BAD_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "ping",
    '{"title": "cut',
    "[1]",
    "[]",
    "null",
    '"text"',
    "7",
    "{} {}",
    "{}]",
]
MISTYPED_VALUES = ["7", 7, 7.0, 1e30, True, [1], {"nested": 1}, 2**63, "NaN"]
BAD_RECORDS = [
    "",
    "one",
    'a "stray,b',
    '"never closed,1',
    '"closed"early,1',
    "line\nbreak",
    "," * 30,
]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are empty and missing keys become null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "submissions": _generate_submissions(rng),
        "post_messages": _messages(rng),
        "post_history": _generate_history(rng),
        "raw_records": _generate_raw_records(rng),
        "raw_posts": _generate_raw_posts(rng),
        "zone_files": _generate_zone_files(rng),
        "communities": [
            {"entry_no": 20 - index, "community": name}
            for index, name in enumerate(
                ["Big", "big", "ALPHA", "", "edge", "gone", "Gone", "ÉMILE", "big"]
            )
        ],
        "stop_lists": [
            {"list_no": list_no, "entries": entries}
            for list_no, entries in enumerate(
                ["the,a,,the", None, "don't, rust,Lake,жук,the", "", "x\\',${env:HOME}"]
            )
        ],
    }


def _random_timestamp(rng: Random) -> datetime:
    """Return a random timestamp. Gaps are often exactly 5 or 30 minutes, 6 hours or whole days, or a microsecond more."""
    return START + timedelta(
        days=rng.choice([0, 1, 2, 4, 7, 7, 8, 9, 9]),
        hours=rng.choice([0, 0, 6, 23]),
        minutes=rng.choice([0, 0, 5, 30, 60]),
        microseconds=rng.choice([0, 0, 0, 1]),
    )


def _random_text(rng: Random, max_words: int) -> str:
    return "".join(
        rng.choice(SAMPLE_WORDS) + rng.choice(SEPARATORS)
        for _ in range(rng.randint(0, max_words))
    )


def _post(rng: Random, seen_at: datetime) -> dict:
    now = float(int(seen_at.timestamp()))
    ages = [
        0,
        0,
        0.25,
        600,
        601,
        21600,
        86400,
        86401,
        400 * 86400,
        -600,
        -601,
        -3600,
        -3601,
    ]
    post = {
        "title": rng.choice(
            [rng.choice(TITLES), "Spark lake tide", _random_text(rng, 5)]
        ),
        "score": rng.choice([-4, 0, 1, 9, 10, 11, 100, 5000]),
        "num_comments": rng.choice([-1, 0, 3, 8]),
        "created_utc": rng.choice(
            [*(now - age for age in ages), 0.0, -5.0, now * 1000, 4e9]
        ),
        "upvote_ratio": rng.choice([0.0, 0.1 + 0.2, 1.0, 1.5, -0.1, 0.0005]),
        "award_count": rng.choice([0, 0, 2, -1]),
        "number_of_upvotes": rng.randint(0, 9),
        "number_of_downvotes": 0,
        "text_content": rng.choice(
            [
                "",
                "same body",
                _random_text(rng, 12),
                _random_text(rng, 12),
                "echo " * 40,
            ]
        ),
        "is_video": rng.random() < 0.3,
    }
    return {
        name: None if rng.random() < 0.08 else value for name, value in post.items()
    }


def _inject_nans(rng: Random, post: dict) -> dict:
    return post | {
        name: float("nan")
        for name in ("created_utc", "upvote_ratio")
        if rng.random() < 0.05
    }


def _generate_submissions(rng: Random) -> list[dict]:
    rows_by_key = {}
    for _ in range(330):
        post_id = rng.choice([0, rng.randint(1, 90), rng.randint(1, 90)])
        fetched_at = _random_timestamp(rng)
        post = _inject_nans(rng, _post(rng, fetched_at))
        fields = {
            FEED_FIELD_MAPPING.get(name, name): value for name, value in post.items()
        }
        rows_by_key[post_id, fetched_at] = dict(
            fields,
            post_id=post_id,
            community=rng.choice(COMMUNITIES),
            fetched_at=fetched_at,
        )
    return _add_duplicates(rng, list(rows_by_key.values()))


def _generate_history(rng: Random) -> list[dict]:
    batch_times = [_random_timestamp(rng).replace(minute=0) for _ in range(260)]
    rows = [
        dict(_inject_nans(rng, _post(rng, ts)), batch_at=ts, file_id=rng.randint(0, 14))
        for ts in batch_times
    ]
    reingested_rows = [
        row | {"batch_at": rng.choice(batch_times)}
        for row in rng.choices(rows[:25], k=120)
    ]
    no_keywords_row = {
        "batch_at": START + timedelta(days=3),
        "file_id": 1,
        "title": "the 42",
    }
    spike_row = {
        "batch_at": max(batch_times),
        "file_id": 2,
        "title": "unheard " * 5 + "lake " * 60,
    }
    return _add_duplicates(rng, [*rows, *reingested_rows, no_keywords_row, spike_row])


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows[:10], k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _messages(rng: Random) -> list[dict]:
    messages = [(_random_timestamp(rng), payload) for payload in BAD_PAYLOADS]
    for _ in range(200):
        arrived_at = _random_timestamp(rng)
        post = {
            name: value
            for name, value in _post(rng, arrived_at).items()
            if rng.random() < 0.95
        }
        if rng.random() < 0.2:
            post[rng.choice([*POST_FIELDS, "Title", 'odd "key"', "closed", "é"])] = (
                rng.choice(MISTYPED_VALUES)
            )
        messages.append(
            (
                arrived_at,
                json.dumps(post, ensure_ascii=rng.random() < 0.5)
                + rng.choice(["", " \n"]),
            )
        )
    messages += [
        (_random_timestamp(rng), payload)
        for _, payload in rng.choices(messages[:30], k=60)
    ]
    rng.shuffle(messages)
    return [
        dict(
            message_id=index,
            partition_no=rng.choice([0, 0, 1, 2]),
            offset_no=index,
            arrived_at=ts,
            payload=text,
        )
        for index, (ts, text) in enumerate(messages)
    ]


def _random_cell(rng: Random, column: str) -> str | None:
    if column in ("title", "text_content", "flair"):
        return _random_text(rng, 4)
    return rng.choice(
        BOOLEAN_CELLS if column == "is_video" else NUMBER_CELLS + JUNK_CELLS
    )


def _generate_raw_posts(rng: Random) -> list[dict]:
    return [
        {
            "row_id": row_id,
            "batch_at": START,
            **{name: _random_cell(rng, name) for name in POST_FIELDS},
        }
        for row_id in range(80)
    ]


def to_csv_record(cells: list[str | None]) -> str:
    texts = (cell or "" for cell in cells)
    return ",".join(
        '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        for text in texts
    )


def _generate_raw_records(rng: Random) -> list[dict]:
    fields = list(POST_FIELDS)
    headers = [
        fields,
        fields[::-1],
        [*fields, "flair"],
        fields[2:],
        [*fields, "score", "Title", "a,b", "a,b", ""],
    ]
    files = [
        [
            to_csv_record(header),
            *(
                to_csv_record([_random_cell(rng, name) for name in header])
                for _ in range(num_rows)
            ),
        ]
        for header, num_rows in zip(headers, [40, 8, 8, 8, 8], strict=True)
    ]
    for record in BAD_RECORDS:
        files[0].insert(rng.randint(1, 30), record)
    files += [
        [to_csv_record(fields)],
        ["whole,fraction,flag,blank,score", "+1,1,TRUE,,3", "-2,1e3,false,,4"],
        ["whole,fraction,flag", "9223372036854775808,2,yes"],
        ['"broken header', "a,b"],
    ]
    return [
        {"file_id": file_id, "record_no": 3 * index - file_id, "record_text": text}
        for file_id, records in enumerate(files, start=100)
        for index, text in reversed(list(enumerate(records)))
    ]


def _generate_zone_files(rng: Random) -> list[dict]:
    data_paths = {
        file_id: f"curated/run-{file_id % 4}/part-{file_id}.parquet"
        for file_id in range(2, 18)
    }
    other_paths = {
        1: "curated/run-0/part-1.PARQUET",
        20: "curated/run-0/_SUCCESS",
        21: "curated/run-1/_SUCCESS",
        22: "curated/run-2/not_SUCCESS",
        23: "raw/misplaced.parquet",
    }
    raw_day_offsets = {100: 0, 101: 0, 102: 1, 104: 2, 105: 3, 106: 5, 107: 6, 108: 7}
    entries = [
        *(
            (file_id, path, START + timedelta(days=file_id < 12))
            for file_id, path in data_paths.items()
        ),
        *(
            (file_id, path, _random_timestamp(rng) + timedelta(days=2))
            for file_id, path in other_paths.items()
        ),
        *(
            (file_id, f"raw/{file_id}.csv", START + timedelta(days=day))
            for file_id, day in raw_day_offsets.items()
        ),
    ]
    return [
        dict(zip(SCHEMAS["zone_files"].names, entry, strict=True)) for entry in entries
    ]
