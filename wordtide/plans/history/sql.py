"""DuckDB SQL equivalents of the history queries."""

from wordtide.plans.sql import (
    CREATED_DAY,
    FETCHES,
    LATEST_BATCH,
    POST_COLUMNS,
    POSTS,
    keywords,
    last_day,
)

_LAST_FETCH_DAY = last_day("submissions", "fetched_at")

PARQUET_SCAN = f"SELECT batch_at, {POST_COLUMNS} FROM post_history"

LATEST_BATCH_SCAN = f"SELECT batch_at, {POST_COLUMNS} FROM {LATEST_BATCH}"

LATEST_FILE_SCAN = f"""
WITH newest AS (
    FROM zone_files WHERE file_path LIKE 'curated/%.parquet' ORDER BY modified_at DESC, file_path DESC LIMIT 1)
SELECT file_path, {POST_COLUMNS} FROM post_history JOIN newest USING (file_id)"""

PARQUET_APPEND = f"""
SELECT {CREATED_DAY} AS created_day, count(*) AS row_count,
       count(*) FILTER (batch_at >= {last_day('post_history', 'batch_at')}) AS second_append_rows,
       count(DISTINCT batch_at) AS batches, coalesce(sum(score), 0)::BIGINT AS score_sum
FROM post_history GROUP BY 1"""

POST_UPSERT = f"""
SELECT post_id, community, title, selftext, score, num_comments,
       min(fetched_at) OVER (PARTITION BY post_id) AS first_fetched_at, fetched_at AS last_fetched_at,
       CASE WHEN first_fetched_at >= {_LAST_FETCH_DAY} THEN 'inserted'
            WHEN last_fetched_at < {_LAST_FETCH_DAY} THEN 'kept' ELSE 'updated' END AS action
FROM submissions QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1"""

KEYWORD_TOTALS_MERGE = f"""
WITH earlier_posts AS (
    FROM {FETCHES} WHERE fetched_at < {_LAST_FETCH_DAY}
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1),
earlier AS (SELECT word, count(*) AS n FROM {keywords('earlier_posts')} GROUP BY word),
recount AS (SELECT word, count(*) AS count, count(DISTINCT post_id) AS posts FROM {keywords(POSTS)} GROUP BY word)
SELECT word, count, posts, coalesce(n, 0) AS previous_count FROM recount LEFT JOIN earlier USING (word)"""

POST_EDIT_HISTORY = """
WITH flagged AS (
    SELECT *, row_number() OVER w = 1 OR selftext IS DISTINCT FROM lag(selftext) OVER w AS starts
    FROM (SELECT DISTINCT post_id, fetched_at, selftext FROM submissions)
    WINDOW w AS (PARTITION BY post_id ORDER BY fetched_at)),
numbered AS (
    SELECT *, (sum(starts::INT) OVER (PARTITION BY post_id ORDER BY fetched_at))::INT AS version_no FROM flagged)
SELECT post_id, version_no, selftext, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY post_id ORDER BY version_no) AS valid_to, count(*) AS fetches
FROM numbered GROUP BY post_id, version_no, selftext"""

HISTORY_DISTINCT_POSTS = """
SELECT title, created_utc, count(*) AS copies, count(DISTINCT batch_at) AS batches,
       min(batch_at) AS first_batch_at, max(batch_at) AS last_batch_at,
       max(score) FILTER (is_last) AS score, max(num_comments) FILTER (is_last) AS num_comments
FROM (SELECT *, batch_at = max(batch_at) OVER (PARTITION BY title, created_utc) AS is_last FROM post_history)
GROUP BY title, created_utc"""

BATCH_OVERLAP = """
WITH seen AS (
    SELECT title, created_utc, batch_at, count(*) AS n, dense_rank() OVER (ORDER BY batch_at) AS batch_no
    FROM post_history GROUP BY title, created_utc, batch_at),
gaps AS (
    SELECT *, batch_no - lag(batch_no) OVER (PARTITION BY title, created_utc ORDER BY batch_no) AS gap FROM seen)
SELECT batch_at, sum(n)::BIGINT AS row_count, count(*) AS posts, count(*) FILTER (gap IS NULL) AS new_posts,
       count(*) FILTER (gap = 1) AS carried_posts, count(*) FILTER (gap > 1) AS returning_posts
FROM gaps GROUP BY batch_at"""

HISTORY_WITHOUT_WITHDRAWN = f"""
SELECT file_id, batch_at, {POST_COLUMNS} FROM post_history
QUALIFY count(*) FILTER (text_content IN ('[withdrawn]', 'withdrawn'))
    OVER (PARTITION BY created_utc, regexp_replace(coalesce(title, ''), '[^a-zA-Z0-9]', '', 'g')) = 0"""

# Assumes each day fits in a single file of the default target size.
HISTORY_COMPACTION = f"""
SELECT batch_at::DATE AS batch_day, count(DISTINCT file_id) AS files_before, count(*) AS row_count,
       count(DISTINCT (batch_at, {POST_COLUMNS})) AS distinct_rows,
       sum(length(concat(title, text_content)))::BIGINT AS text_chars, 1::BIGINT AS files_after
FROM post_history GROUP BY 1"""
