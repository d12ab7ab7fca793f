"""DuckDB SQL for the models' training and evaluation data."""

from wordtide.plans.sql import POSTS, keywords

LABELLED_POSTS = f"""
WITH first_fetches AS (SELECT post_id, min(fetched_at) AS first_at FROM submissions GROUP BY post_id)
SELECT post_id, community, score >= 10 AS popular,
       first_at > (SELECT max(fetched_at) FROM submissions) - INTERVAL 48 HOUR AS held_out
FROM {POSTS} JOIN first_fetches USING (post_id)"""

POST_KEYWORD_COUNTS = (
    f"SELECT post_id, word, count(*) AS occurrences FROM {keywords(POSTS)} GROUP BY ALL"
)
