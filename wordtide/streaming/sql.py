"""DuckDB SQL queries that compute the expected final results of the streaming queries."""

from wordtide.plans.sql import (
    FETCHES,
    HAS_VALID_CREATED_UTC,
    POST_COLUMNS,
    PUBLISHED_POSTS,
    VALID_MESSAGES,
    keywords,
    label,
    last_day,
    sanitized_posts,
    slot,
)
from wordtide.schema import POST_TYPES

_MESSAGE_KEYWORDS = keywords(sanitized_posts(VALID_MESSAGES))

STREAM_DRAIN = f"SELECT {POST_COLUMNS} FROM {VALID_MESSAGES}"

STREAM_ROUNDTRIP = f"SELECT {POST_COLUMNS} FROM {FETCHES}"

LAND_POSTS = f"SELECT {POST_COLUMNS} FROM {sanitized_posts(VALID_MESSAGES)}"

POSTS_TO_TRENDS = f"SELECT word, count(*) AS count FROM {keywords(sanitized_posts(PUBLISHED_POSTS))} GROUP BY word"

STREAM_TREND_REFRESH = f"""
SELECT {label(slot('arrived_at'))} AS batch_label, word, count(*) AS count FROM {_MESSAGE_KEYWORDS} GROUP BY ALL"""

STREAM_RESUME = f"""
WITH messages AS (
    SELECT 1 + (m.arrived_at >= {last_day('post_messages', 'arrived_at')})::INT AS run_no,
           m.message_id, v.message_id AS valid_id, v.score
    FROM post_messages m LEFT JOIN {VALID_MESSAGES} v ON v.message_id = m.message_id),
runs AS (
    SELECT run_no, count(message_id) AS consumed, count(valid_id) AS landed, coalesce(sum(score), 0) AS score
    FROM (VALUES (1), (2), (3)) AS numbers (run_no) LEFT JOIN messages USING (run_no) GROUP BY run_no)
SELECT run_no, consumed, consumed - landed AS rejected,
       coalesce(last_value(nullif(landed, 0) IGNORE NULLS) OVER w, 0) AS snapshot_rows,
       (sum(landed) OVER w)::BIGINT AS history_rows, (sum(score) OVER w)::BIGINT AS history_score
FROM runs WINDOW w AS (ORDER BY run_no)"""

_LANDED_COLUMNS = " UNION ALL ".join(
    f"""SELECT run_day, '{name}' AS column_name, {position} AS position,
               if(count({name}) > 0, '{data_type.simpleString()}', 'string') AS data_type, count(*) AS table_rows,
               count(*) FILTER (regexp_matches({name}::VARCHAR, '[a-zA-Z0-9]')) AS filled_cells
        FROM landed GROUP BY run_day"""
    for position, (name, data_type) in enumerate(POST_TYPES.items(), start=1)
)

LANDING_WORKFLOW = f"""
WITH landed AS MATERIALIZED (SELECT arrived_at::DATE AS run_day, * FROM {VALID_MESSAGES})
SELECT *, (sum(table_rows) OVER (PARTITION BY column_name ORDER BY run_day))::BIGINT AS history_rows
FROM ({_LANDED_COLUMNS})"""

STREAM_MESSAGE_TRACE = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY partition_no ORDER BY arrived_at, message_id) - 1 AS place,
           message_id IN (SELECT message_id FROM {VALID_MESSAGES}) AS is_valid
    FROM post_messages)
SELECT partition_no, place AS offset_no, (partition_no << 48) + place AS message_id,
       1 + (arrived_at >= {last_day('post_messages', 'arrived_at')})::INT AS run_no,
       if(is_valid, 'stored', 'rejected') AS outcome, payload
FROM placed"""

STREAM_KEYWORD_TOTALS = f"""
SELECT word, count(*) AS count, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM {_MESSAGE_KEYWORDS} GROUP BY word"""

STREAM_HOURLY_KEYWORDS = f"""
SELECT to_timestamp(floor(created_utc / 3600) * 3600) AS hour_start, word, count(*) AS count
FROM {_MESSAGE_KEYWORDS} WHERE epoch_us(arrived_at) / 1e6 - created_utc BETWEEN -3600 AND 86400 GROUP BY ALL"""

STREAM_SLIDING_KEYWORDS = f"""
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, word))::INT AS rank,
       word, count(*) AS count
FROM (SELECT word, {slot('batch_at', '6 HOUR')} - to_hours(unnest([0, 6, 12, 18])) AS window_start
      FROM {keywords('post_history')})
GROUP BY window_start, word QUALIFY rank <= 20"""

STREAM_KEYWORD_EPISODES = f"""
WITH numbered AS (SELECT title, fetched_at, row_number() OVER () AS row_no FROM submissions),
moments AS (
    SELECT word, fetched_at, count(DISTINCT row_no) AS n,
           fetched_at > lag(fetched_at) OVER (PARTITION BY word ORDER BY fetched_at) + INTERVAL 30 MINUTE AS starts
    FROM {keywords('numbered', 'title')} GROUP BY word, fetched_at)
SELECT word, min(fetched_at) AS first_at, max(fetched_at) AS last_at, sum(n)::BIGINT AS mentions
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY word ORDER BY fetched_at) AS episode FROM moments)
GROUP BY word, episode HAVING mentions >= 3"""

# Any duplicate may supply the message ID; within a single micro-batch, the smallest ID is used.
STREAM_NEW_POSTS = f"SELECT title, created_utc, min(message_id) AS message_id FROM {VALID_MESSAGES} GROUP BY ALL"

STREAM_LATE_POSTS = f"""
SELECT message_id, partition_no, created_utc, max(created_utc) OVER w - created_utc AS seconds_behind
FROM {VALID_MESSAGES} WHERE {HAS_VALID_CREATED_UTC}
WINDOW w AS (PARTITION BY partition_no ORDER BY offset_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY seconds_behind > 86400"""

STREAM_SCORE_ALERTS = """
SELECT post_id, milestone, fetched_at AS reached_at, score, community
FROM (SELECT *, unnest([10, 100, 1000]) AS milestone FROM submissions) WHERE score >= milestone
QUALIFY row_number() OVER (PARTITION BY post_id, milestone ORDER BY fetched_at) = 1"""

STREAM_SPIKE_ALERTS = f"""
WITH hourly AS (
    SELECT *, {slot('batch_at', '1 HOUR')} AS hour_start, batch_at >= {last_day('post_history', 'batch_at')} AS is_live
    FROM post_history),
hours AS (SELECT greatest(count(DISTINCT hour_start), 1) FROM hourly WHERE NOT is_live),
usual AS (SELECT word, count(*) AS n FROM {keywords('hourly')} WHERE NOT is_live GROUP BY word),
live AS (SELECT hour_start, word, count(*) AS count FROM {keywords('hourly')} WHERE is_live GROUP BY ALL)
SELECT hour_start, word, count, coalesce(n, 0) / (FROM hours) AS usual_count
FROM live LEFT JOIN usual USING (word) WHERE count >= 5 AND count * (FROM hours) >= 5 * coalesce(n, 0)"""

STREAM_CROSSPOSTS = f"""
WITH seen AS (
    SELECT DISTINCT post_id, community, created_utc, trim(lower(title), ' ') AS title_key
    FROM {FETCHES} WHERE {HAS_VALID_CREATED_UTC} AND title_key <> '')
SELECT b.post_id, a.post_id AS source_post_id, b.created_utc - a.created_utc AS delay_seconds
FROM seen a JOIN seen b USING (title_key)
WHERE a.post_id <> b.post_id AND a.community <> b.community AND delay_seconds > 0 AND delay_seconds <= 21600
QUALIFY row_number() OVER (PARTITION BY b.post_id ORDER BY delay_seconds DESC, a.post_id) = 1"""
