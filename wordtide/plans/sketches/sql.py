"""DuckDB SQL queries for the exact values that the sketches approximate."""

from wordtide.plans.sql import FETCHES, POSTS, keywords

EXACT_VOCABULARY = f"""
WITH used AS (SELECT batch_at::DATE AS batch_day, word FROM {keywords('post_history')})
SELECT batch_day, count(*) AS occurrences, count(DISTINCT word) AS day_words,
       (SELECT count(DISTINCT word) FROM used u WHERE u.batch_day <= used.batch_day) AS words_so_far
FROM used GROUP BY batch_day"""

EXACT_KEYWORD_COUNTS = f"""
SELECT word, count(*) FILTER (is_latest) AS latest, count(*) FILTER (NOT is_latest) AS earlier
FROM (SELECT word, batch_at = (SELECT max(batch_at) FROM post_history) AS is_latest FROM {keywords('post_history')})
GROUP BY word"""

SORTED_SCORES = f"""
SELECT community, list_sort(list(score)) AS scores FROM {POSTS} WHERE score IS NOT NULL
GROUP BY ROLLUP (community) HAVING count(*) > 0"""

EXACT_WEEKLY_POSTS = f"""
WITH seen AS (SELECT community, fetched_at::DATE AS fetch_day, post_id FROM {FETCHES})
SELECT community, fetch_day, count(*) AS fetches,
       (SELECT count(DISTINCT post_id) FROM seen s
        WHERE s.community = seen.community AND seen.fetch_day - s.fetch_day BETWEEN 0 AND 6) AS week_posts
FROM seen GROUP BY community, fetch_day"""
