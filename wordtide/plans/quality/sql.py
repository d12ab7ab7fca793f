"""DuckDB SQL equivalents of the data quality queries."""

from wordtide.plans.sql import (
    CSV_HEADERS,
    CSV_RECORDS,
    DECODED_MESSAGES,
    DOCUMENTS,
    FIRST_SEEN_POSTS,
    HAS_VALID_CREATED_UTC,
    cast_cell,
    slot,
)
from wordtide.schema import POST_FIELDS, POST_TYPES

_EXPECTED_HEADER = str(list(POST_FIELDS))

JSON_REJECTS = rf"""
SELECT message_id,
       CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN bad_field IS NOT NULL THEN 'mistyped' END AS reason,
       bad_field, payload
FROM {DECODED_MESSAGES} WHERE reason IS NOT NULL"""

_JSON_SCALAR_TEMPLATE = "CASE WHEN json_type(payload, '$.{0}') NOT IN ('ARRAY', 'OBJECT') THEN payload ->> '$.{0}' END"
_CAST_FIELDS = ", ".join(
    f"{cast_cell(_JSON_SCALAR_TEMPLATE.format(name), dtype.simpleString())} AS {name}"
    for name, dtype in POST_TYPES.items()
)
_FAILED_CAST_FIELDS = ", ".join(
    f"CASE WHEN json_type(payload, '$.{name}') <> 'NULL' AND {name} IS NULL THEN '{name}' END"
    for name in POST_FIELDS
)

SALVAGED_MESSAGES = f"""
WITH mistyped AS MATERIALIZED (FROM ({JSON_REJECTS}) WHERE reason = 'mistyped')
SELECT * EXCLUDE (payload), concat_ws(',', {_FAILED_CAST_FIELDS}) AS lost_fields
FROM (SELECT message_id, payload, {_CAST_FIELDS} FROM mistyped)"""

TOPIC_PARTITION_AUDIT = """
WITH stamped AS (
    SELECT *, (epoch_us(max(arrived_at) OVER w) - epoch_us(arrived_at)) / 1e6 AS disorder
    FROM post_messages WINDOW w AS (PARTITION BY partition_no ORDER BY offset_no, arrived_at))
SELECT partition_no, count(*) AS messages,
       max(offset_no) - min(offset_no) + 1 - count(DISTINCT offset_no) AS missing_offsets,
       count(*) - count(DISTINCT offset_no) AS repeated_offsets,
       count(*) FILTER (disorder > 0) AS out_of_order, max(disorder) AS max_disorder_seconds
FROM stamped GROUP BY partition_no"""

MESSAGE_FIELD_PROFILE = f"""
SELECT entry.key AS field,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type) END AS json_type,
       count(*) AS messages, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       list_contains({_EXPECTED_HEADER}, entry.key) AS is_post_field
FROM (FROM {DOCUMENTS} WHERE json_type(doc) = 'OBJECT'), json_each(doc) AS entry GROUP BY 1, 2"""

HEADER_DRIFT = f"""
WITH counts AS (SELECT file_id, count(*) AS n, count(*) FILTER (NOT accepted) AS bad FROM {CSV_RECORDS} GROUP BY 1)
SELECT file_id,
       CASE WHEN header = {_EXPECTED_HEADER} THEN 'standard'
            WHEN list_sort(header) = list_sort({_EXPECTED_HEADER}) THEN 'reordered' ELSE 'different' END AS status,
       coalesce(array_to_string([c FOR c IN {_EXPECTED_HEADER} IF c NOT IN header], ','), '') AS missing_columns,
       coalesce(array_to_string([c FOR c IN header IF c NOT IN {_EXPECTED_HEADER}], ','), '') AS extra_columns,
       coalesce(n, 0) AS records, coalesce(bad, 0) AS bad_records
FROM {CSV_HEADERS} LEFT JOIN counts USING (file_id)"""

ZONE_AUDIT = """
SELECT file_id, file_path, coalesce(n, 0) AS row_count,
       CASE WHEN file_path IS NULL THEN 'unlisted'
            WHEN n IS NULL THEN 'empty'
            WHEN regexp_replace(file_path, '[^/]*$', '_SUCCESS') IN (SELECT file_path FROM zone_files) THEN 'ok'
            ELSE 'unfinished' END AS status
FROM (FROM zone_files WHERE file_path LIKE 'curated/%.parquet')
FULL JOIN (SELECT file_id, count(*) AS n FROM post_history GROUP BY file_id) USING (file_id)"""

POST_VALIDATION = """
WITH checked AS (
    SELECT batch_at, coalesce(trim(title, ' '), '') = '' AS no_title,
           created_utc IS NULL OR isnan(created_utc) OR created_utc <= 0
               OR created_utc > epoch_us(batch_at) / 1e6 + 600 AS odd_time,
           isnan(upvote_ratio) OR upvote_ratio < 0 OR upvote_ratio > 1 AS odd_ratio,
           num_comments < 0 OR award_count < 0 OR number_of_upvotes < 0 OR number_of_downvotes < 0 AS odd_count
    FROM post_history)
SELECT batch_at::DATE AS batch_day, count(*) AS row_count,
       count(*) FILTER (no_title) AS bad_title, count(*) FILTER (odd_time) AS bad_time,
       count(*) FILTER (odd_ratio) AS bad_ratio, count(*) FILTER (odd_count) AS bad_count,
       count(*) FILTER (no_title OR odd_time OR odd_ratio OR odd_count) AS quarantined
FROM checked GROUP BY 1"""

SCHEDULE_GAPS = f"""
SELECT lag(slot) OVER w + INTERVAL 10 MINUTE AS gap_start, slot AS gap_end,
       date_diff('minute', gap_start, gap_end) // 10 AS missed_runs,
       lag(n) OVER w AS messages_before, n AS messages_after
FROM (SELECT {slot('arrived_at')} AS slot, count(*) AS n FROM post_messages GROUP BY 1)
WINDOW w AS (ORDER BY slot) QUALIFY missed_runs > 0"""

INGEST_LAG = f"""
WITH lags AS (
    SELECT community, epoch_us(fetched_at) / 1e6 - created_utc AS seconds FROM {FIRST_SEEN_POSTS} WHERE {HAS_VALID_CREATED_UTC})
SELECT community, count(*) AS posts,
       list_sort(list(seconds))[ceil(0.5 * count(*))::BIGINT] AS p50_seconds,
       list_sort(list(seconds))[ceil(0.95 * count(*))::BIGINT] AS p95_seconds,
       max(seconds) AS max_seconds, count(*) FILTER (seconds > 600) AS late_posts
FROM lags GROUP BY community"""
