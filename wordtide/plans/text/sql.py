"""DuckDB SQL equivalents of the text processing and type casting queries."""

from wordtide.plans.sql import (
    POST_COLUMNS,
    POSTS,
    WHITESPACE_CHARS,
    cast_cell,
    keywords,
    sanitized,
    sanitized_posts,
    tokens,
)
from wordtide.schema import NUMERIC_FIELDS, POST_FIELDS, POST_TYPES, TEXT_FIELDS

CLEAN_STEPS = rf"""
SELECT post_id,
       replace(body, ',', '') AS no_commas,
       trim(regexp_replace(body, '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' ') AS collapsed,
       regexp_replace(body, '[^a-zA-Z0-9{WHITESPACE_CHARS}]', '', 'g') AS ascii_only,
       replace(replace(replace(body, '\n', ' '), chr(10), ' '), '\', ' ') AS no_breaks,
       {sanitized('body')} AS sanitized
FROM (SELECT post_id, coalesce(text_content, '') AS body FROM {POSTS})"""

SANITIZE_POSTS = f"SELECT post_id, {POST_COLUMNS} FROM {sanitized_posts(POSTS)}"

SANITIZER_LOSS = rf"""
WITH measured AS (
    SELECT community, title, concat(title, text_content) AS whole,
           {sanitized('title')} AS clean_title, {sanitized('text_content')} AS clean_body,
           length(regexp_replace(whole, '[a-zA-Z]|\P{{L}}', '', 'g')) AS lost
    FROM {POSTS})
SELECT community, count(*) AS posts, sum(length(whole))::BIGINT AS chars_before,
       sum(length(clean_title) + length(clean_body))::BIGINT AS chars_after,
       sum(lost)::BIGINT AS letters_lost, count(*) FILTER (lost > 0) AS posts_damaged,
       count(*) FILTER (title <> '' AND NOT regexp_matches(clean_title, '[a-zA-Z0-9]')) AS titles_emptied
FROM measured GROUP BY community"""

COMBINE_TEXT = (
    f"SELECT post_id, lower(concat(title, ' ', text_content)) AS text FROM {POSTS}"
)

TOKENIZE = f"""
SELECT post_id, coalesce(array_to_string(found, ' '), '') AS tokens, len(found)::INT AS token_count,
       len(list_distinct(found))::INT AS distinct_tokens
FROM (SELECT post_id, {tokens()} AS found FROM {POSTS})"""

TOKEN_EXPLODE = f"SELECT post_id, unnest({tokens()}) AS word FROM {POSTS}"

STOPWORD_FILTER = f"SELECT post_id, word FROM {keywords(POSTS)}"

WORD_COUNT = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({tokens()}) AS word FROM post_history) GROUP BY word"""

STOPWORD_LIST = f"""
WITH pieces AS (SELECT list_no, unnest(string_split(coalesce(entries, ''), ',')) AS word FROM stop_lists)
SELECT word, count(*) AS listings, count(DISTINCT list_no) AS lists, coalesce(max(count), 0) AS removed
FROM pieces LEFT JOIN ({WORD_COUNT}) USING (word) GROUP BY word"""

_CASTS = {
    name: cast_cell(f"raw_posts.{name}", dtype.simpleString())
    for name, dtype in POST_TYPES.items()
}
_TYPED_FIELDS = ", ".join(
    f"{cast_expr} AS {name}" for name, cast_expr in _CASTS.items()
)
_FAILED_CAST_FIELDS = ", ".join(
    f"CASE WHEN trim(raw_posts.{name}, ' ') <> '' AND ({cast_expr}) IS NULL THEN '{name}' END"
    for name, cast_expr in _CASTS.items()
)

APPLY_MAPPING = f"SELECT row_id, {_TYPED_FIELDS}, concat_ws(',', {_FAILED_CAST_FIELDS}) AS failed_fields FROM raw_posts"

_NUMERIC_CELLS = " UNION ALL ".join(
    f"SELECT row_id, '{name}' AS field, {name} AS cell FROM raw_posts"
    for name in NUMERIC_FIELDS
)

PARSE_NUMERIC = f"""
SELECT row_id, field,
       CASE WHEN whole IS NOT NULL THEN 'integer' WHEN fraction IS NOT NULL THEN 'float' ELSE 'none' END AS kind,
       whole AS as_integer, CASE WHEN whole IS NULL THEN fraction END AS as_float
FROM (SELECT *, {cast_cell('cell', 'bigint')} AS whole, {cast_cell('cell', 'double')} AS fraction
      FROM ({_NUMERIC_CELLS}))"""

PARSE_BOOLEAN = """
SELECT row_id, is_video AS raw_value,
       CASE lower(is_video) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_video
FROM raw_posts"""

_AS_TEXT = ", ".join(
    name if name in TEXT_FIELDS else f"replace({name}::VARCHAR, 'nan', 'NaN') AS {name}"
    for name in POST_FIELDS
)

STRINGIFY = f"SELECT {_AS_TEXT} FROM post_history"
