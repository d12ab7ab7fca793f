"""DuckDB SQL equivalents of the ingest queries."""

from wordtide.plans.sql import (
    CSV_HEADERS,
    CSV_RECORDS,
    DECIMAL_PATTERN,
    FETCHES,
    INTEGER_PATTERN,
    IS_LISTED,
    NEWEST_FIRST,
    POST_COLUMNS,
    POSTS,
    PUBLISHED_POSTS,
    VALID_MESSAGES,
    cast_cell,
    label,
    last_day,
    sanitized_posts,
    slot,
)
from wordtide.schema import POST_FIELDS, POST_TYPES

_TEXT_OR_EMPTY = "* REPLACE (coalesce(title, '') AS title, coalesce(text_content, '') AS text_content)"

FEED_SELECT = f"SELECT * FROM submissions WHERE {IS_LISTED}"

FEEDS_MISSING = """
SELECT lower(community) AS community, count(*) AS listings, min(entry_no) AS first_entry_no
FROM communities WHERE lower(community) NOT IN (SELECT lower(community) FROM submissions) GROUP BY 1"""

FEED_UNION = f"""
WITH entries AS (
    SELECT entry_no, lower(community) AS name,
           entry_no > min(entry_no) OVER (PARTITION BY lower(community)) AS is_repeat
    FROM communities),
clock AS (SELECT epoch_us(max(fetched_at)) / 1e6 AS now FROM submissions)
SELECT entry_no, post_id, community, title, created_utc, is_repeat
FROM {POSTS} JOIN entries ON name = community
WHERE created_utc > (FROM clock) - 86400 AND created_utc <= (FROM clock)"""

NEWEST_PER_COMMUNITY = f"""
SELECT community, post_id, created_utc, title FROM {POSTS}
QUALIFY row_number() OVER (PARTITION BY community ORDER BY {NEWEST_FIRST}) = 1"""

_POLLED_FETCHES = (
    f"(SELECT *, {slot('fetched_at')} AS poll_at FROM {FETCHES} WHERE {IS_LISTED})"
)

NEWEST_PER_POLL = f"""
SELECT poll_at, community, post_id, created_utc, title, score FROM {_POLLED_FETCHES}
QUALIFY row_number() OVER (PARTITION BY poll_at, community ORDER BY {NEWEST_FIRST}, fetched_at DESC) = 1"""

POLL_COVERAGE = f"""
WITH shown AS (
    FROM {_POLLED_FETCHES}
    QUALIFY row_number() OVER (PARTITION BY poll_at, community, post_id ORDER BY fetched_at DESC) = 1),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY poll_at, community ORDER BY {NEWEST_FIRST}) AS place FROM shown)
SELECT community, fetch_limit, count(DISTINCT post_id) AS posts,
       count(DISTINCT post_id) FILTER (place <= fetch_limit) AS captured,
       count(*) FILTER (place <= fetch_limit) AS messages
FROM (SELECT *, unnest([1, 10, 100, 1000]) AS fetch_limit FROM ranked) GROUP BY ALL"""

POST_PROJECT = f"SELECT {POST_COLUMNS} FROM {FETCHES}"

JSON_ROUNDTRIP = POST_PROJECT

PUBLISH_POSTS = f"SELECT * FROM {PUBLISHED_POSTS}"

CONFORM_COLUMNS = (
    f"SELECT {_TEXT_OR_EMPTY} FROM (SELECT {POST_COLUMNS} FROM {VALID_MESSAGES})"
)

BATCH_STAMP = f"""
SELECT batch_at, {label('batch_at')} AS batch_label, count(*) AS row_count FROM post_history GROUP BY batch_at"""

CSV_LAND = f"SELECT {POST_COLUMNS} FROM {sanitized_posts(FETCHES)}"

CSV_QUOTING = (
    f"SELECT {_TEXT_OR_EMPTY} FROM (SELECT post_id, title, text_content FROM {POSTS})"
)

SNAPSHOT_REPLACE = f"""
SELECT {_TEXT_OR_EMPTY} FROM ({POST_PROJECT} WHERE fetched_at >= {last_day('submissions', 'fetched_at')})"""

_CELLS_BY_NAME = ", ".join(
    f"cells[list_position(header, '{name}')] AS {name}" for name in POST_FIELDS
)
_TYPED_CELLS = ", ".join(
    f"{cast_cell(name, dtype.simpleString())} AS {name}"
    for name, dtype in POST_TYPES.items()
)

CSV_SCAN = f"SELECT {_CELLS_BY_NAME} FROM {CSV_RECORDS} WHERE accepted"

CSV_TO_PARQUET = (
    f"SELECT {_TEXT_OR_EMPTY} FROM (SELECT {_TYPED_CELLS} FROM ({CSV_SCAN}))"
)

_NAMED_CELLS = f"""
names AS (
    SELECT file_id, column_name, list_position(header, column_name) AS place
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM {CSV_HEADERS})),
named_cells AS (
    SELECT file_id, column_name, nullif(cells[place], '') AS cell
    FROM names LEFT JOIN (FROM {CSV_RECORDS} WHERE accepted) USING (file_id))"""
_INFERRED_TYPE = f"""
CASE WHEN count(cell) = 0 THEN 'string'
     WHEN bool_and(regexp_full_match(cell, '{INTEGER_PATTERN}')) AND count(try_cast(cell AS BIGINT)) = count(cell)
     THEN 'bigint'
     WHEN bool_and(regexp_full_match(cell, '{DECIMAL_PATTERN}')) THEN 'double'
     WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
     ELSE 'string' END"""

SCHEMA_DISCOVER = f"""
WITH {_NAMED_CELLS},
places AS (
    SELECT column_name, first(place ORDER BY n DESC, place)::INT AS position, sum(n)::BIGINT AS files
    FROM (SELECT column_name, place, count(*) AS n FROM names GROUP BY ALL) GROUP BY column_name),
types AS (
    SELECT column_name, {_INFERRED_TYPE} AS data_type, count(cell) AS filled_cells
    FROM named_cells GROUP BY column_name)
SELECT column_name, position, data_type, files, filled_cells FROM places JOIN types USING (column_name)"""

SCHEMA_EVOLVE = f"""
WITH {_NAMED_CELLS},
files AS (SELECT file_id, modified_at::DATE AS crawl_day FROM zone_files SEMI JOIN raw_records USING (file_id)),
crawls AS (SELECT crawl_day, lag(crawl_day) OVER (ORDER BY crawl_day) AS day_before FROM files GROUP BY crawl_day),
found AS (
    SELECT crawl_day, column_name, {_INFERRED_TYPE} AS new_type
    FROM named_cells JOIN files USING (file_id) GROUP BY crawl_day, column_name),
known AS (
    SELECT crawls.crawl_day, column_name, new_type AS old_type FROM crawls JOIN found ON found.crawl_day = day_before)
SELECT crawl_day, column_name,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       old_type, new_type
FROM known FULL JOIN found USING (crawl_day, column_name) WHERE old_type IS DISTINCT FROM new_type"""
