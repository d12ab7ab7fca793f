"""DuckDB SQL fragments shared across the plan packages."""

from wordtide.schema import FEED_FIELD_MAPPING, POST_FIELDS, POST_TYPES, TEXT_FIELDS

POST_COLUMNS = ", ".join(POST_FIELDS)
FEED_COLUMNS = ", ".join(
    f"{FEED_FIELD_MAPPING.get(name, name)} AS {name}" for name in POST_FIELDS
)
WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x{85}\p{Z}"
NEWEST_FIRST = (
    "CASE WHEN NOT isnan(created_utc) THEN created_utc END DESC NULLS LAST, post_id"
)
IS_LISTED = "lower(community) IN (SELECT lower(community) FROM communities)"
HAS_VALID_CREATED_UTC = "created_utc > 0 AND created_utc < 4e9"
CREATED_DAY = f"CASE WHEN {HAS_VALID_CREATED_UTC} THEN DATE '1970-01-01' + floor(created_utc / 86400)::INT END"
STOP_WORDS = "(SELECT unnest(string_split(entries, ',')) FROM stop_lists)"

FETCHES = f"(SELECT post_id, lower(community) AS community, {FEED_COLUMNS}, fetched_at FROM submissions)"
POSTS = f"(FROM {FETCHES} QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1)"
FIRST_SEEN_POSTS = f"(FROM {FETCHES} QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at) = 1)"
PUBLISHED_POSTS = f"""(
    SELECT {POST_COLUMNS} FROM {POSTS} WHERE {IS_LISTED}
    QUALIFY row_number() OVER (PARTITION BY community ORDER BY {NEWEST_FIRST}) <= 1000)"""
LATEST_BATCH = (
    "(FROM post_history WHERE batch_at = (SELECT max(batch_at) FROM post_history))"
)


def slot(timestamp: str, interval: str = "10 MINUTE") -> str:
    return f"time_bucket(INTERVAL {interval}, {timestamp}::TIMESTAMP)"


def label(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%d_%H-%M-%S')"


def last_day(table: str, column: str) -> str:
    return f"(SELECT max({column})::DATE FROM {table})"


def sanitized(text: str) -> str:
    collapsed = f"trim(regexp_replace(replace(coalesce({text}, ''), ',', ''), '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"
    return f"regexp_replace({collapsed}, '[^a-zA-Z0-9 ]', '', 'g')"


def sanitized_posts(posts: str) -> str:
    return f"(SELECT * REPLACE ({', '.join(f'{sanitized(name)} AS {name}' for name in TEXT_FIELDS)}) FROM {posts})"


def runs(text: str = "concat(title, ' ', text_content)") -> str:
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '[\p{{L}}\p{{N}}_]+')"


def tokens(text: str = "concat(title, ' ', text_content)") -> str:
    return rf"list_filter({runs(text)}, lambda w: NOT regexp_matches(w, '\p{{Nd}}'))"


def keywords(posts: str, text: str = "concat(title, ' ', text_content)") -> str:
    """Build a subquery with one row per keyword occurrence, retaining the post's columns."""
    return f"(FROM (SELECT *, unnest({tokens(text)}) AS word FROM {posts}) WHERE word NOT IN {STOP_WORDS})"


INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def cast_cell(cell: str, data_type: str) -> str:
    text = f"lower(trim({cell}, ' '))"
    return {
        "string": cell,
        "bigint": f"CASE WHEN regexp_full_match({text}, '{INTEGER_PATTERN}') THEN try_cast({text} AS BIGINT) END",
        "double": f"""CASE WHEN regexp_full_match({text}, '{DECIMAL_PATTERN}|nan|[+-]?infinity')
                      THEN try_cast({text} AS DOUBLE) END""",
        "boolean": f"""CASE WHEN {text} IN ('true', 't', 'yes', 'y', '1') THEN true
                            WHEN {text} IN ('false', 'f', 'no', 'n', '0') THEN false END""",
    }[data_type]


_CELL_PATTERN = r'"(?:[^"]|"")*"|[^",\r\n]*'
_SPLIT_RECORDS = f"""(
    SELECT file_id, record_no = min(record_no) OVER (PARTITION BY file_id) AS is_header,
           CASE WHEN record_text <> '' AND regexp_full_match(record_text, '({_CELL_PATTERN})(,({_CELL_PATTERN}))*')
           THEN list_transform(regexp_extract_all(record_text || ',', '({_CELL_PATTERN}),', 1),
                               lambda c: CASE WHEN c[1] = '"' THEN replace(c[2:-2], '""', '"') ELSE c END)
           END AS cells
    FROM raw_records)"""
CSV_HEADERS = f"(SELECT file_id, coalesce(cells, []) AS header FROM {_SPLIT_RECORDS} WHERE is_header)"
CSV_RECORDS = f"""(
    SELECT file_id, header, cells, coalesce(len(cells) = len(header), false) AS accepted
    FROM {_SPLIT_RECORDS} JOIN {CSV_HEADERS} USING (file_id) WHERE NOT is_header)"""

_JSON_TYPES = {
    "string": "'VARCHAR'",
    "bigint": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "boolean": "'BOOLEAN'",
}
_TYPED_FIELDS = ", ".join(
    f"""CASE WHEN json_type(doc, '$.{name}') IN ({_JSON_TYPES[dtype.simpleString()]})
        THEN try_cast(json_extract_string(doc, '$.{name}') AS {dtype.simpleString()}) END AS {name}"""
    for name, dtype in POST_TYPES.items()
)
_FIRST_MISTYPED = " ".join(
    f"WHEN json_type(doc, '$.{name}') <> 'NULL' AND {name} IS NULL THEN '{name}'"
    for name in POST_FIELDS
)
DOCUMENTS = "(SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM post_messages)"
DECODED_MESSAGES = f"""(
    SELECT *, CASE {_FIRST_MISTYPED} END AS bad_field FROM (SELECT *, {_TYPED_FIELDS} FROM {DOCUMENTS}))"""
VALID_MESSAGES = f"""(
    SELECT * EXCLUDE (payload, doc) FROM {DECODED_MESSAGES} WHERE json_type(doc) = 'OBJECT' AND bad_field IS NULL)"""
