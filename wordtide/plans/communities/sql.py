"""DuckDB reference SQL for the community queries."""

from wordtide.plans.sql import CREATED_DAY, FETCHES, FIRST_SEEN_POSTS, POSTS, keywords

_COMMUNITY_KEYWORD_COUNTS = f"""(
    SELECT community, word, count(*) AS count, count(DISTINCT post_id) AS posts FROM {keywords(POSTS)} GROUP BY ALL)"""

ENGAGEMENT_ROLLUP = f"""
SELECT ['community_day', 'community', 'day', 'total'][grouping(community, created_day) + 1] AS level,
       community, created_day, count(*) AS posts, count(*) FILTER (is_video) AS video_posts,
       coalesce(sum(score), 0)::BIGINT AS score_sum, coalesce(sum(num_comments), 0)::BIGINT AS comment_sum,
       coalesce(sum(award_count), 0)::BIGINT AS award_sum,
       avg(upvote_ratio) FILTER (upvote_ratio BETWEEN 0 AND 1) AS mean_ratio
FROM (SELECT *, {CREATED_DAY} AS created_day FROM {POSTS})
GROUP BY CUBE (community, created_day) HAVING count(*) > 0"""

SCORE_VELOCITY = f"""
WITH readings AS (
    SELECT DISTINCT post_id, community, score, fetched_at, epoch_us(fetched_at) AS micros
    FROM {FETCHES} WHERE score IS NOT NULL),
speeds AS (
    SELECT b.community, b.post_id, b.fetched_at AS peak_at,
           (b.score::DOUBLE - a.score) * 3600 / ((b.micros - a.micros) / 1e6) AS points_per_hour
    FROM readings b JOIN readings a ON a.post_id = b.post_id AND a.micros <= b.micros - 300000000
    QUALIFY a.micros = max(a.micros) OVER (PARTITION BY b.post_id, b.micros)),
peaks AS (
    FROM speeds
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY round(points_per_hour, 6) DESC, peak_at) = 1)
SELECT community,
       (row_number() OVER (PARTITION BY community ORDER BY round(points_per_hour, 6) DESC, post_id))::INT AS rank,
       post_id, peak_at, points_per_hour
FROM peaks QUALIFY rank <= 10"""

KEYWORD_ENGAGEMENT = f"""
SELECT word, count(*) AS posts, sum(score)::BIGINT AS score_sum, median(score::DOUBLE) AS median_score,
       avg(num_comments) AS mean_comments, count(*) FILTER (is_video) AS video_posts
FROM (SELECT DISTINCT word, post_id, score, num_comments, is_video FROM {keywords(POSTS)} WHERE score IS NOT NULL)
GROUP BY word HAVING count(*) >= 5"""

COMMUNITY_KEYWORDS = f"""
SELECT community, (row_number() OVER (PARTITION BY community ORDER BY count DESC, word))::INT AS rank,
       word, count, posts
FROM {_COMMUNITY_KEYWORD_COUNTS} QUALIFY rank <= 10"""

DISTINCTIVE_KEYWORDS = f"""
WITH weighted AS (
    SELECT *, count * ln(count(DISTINCT community) OVER () / count(*) OVER (PARTITION BY word)) AS weight
    FROM {_COMMUNITY_KEYWORD_COUNTS} QUALIFY weight > 0)
SELECT community, (row_number() OVER (PARTITION BY community ORDER BY round(weight, 6) DESC, word))::INT AS rank,
       word, count, weight
FROM weighted QUALIFY rank <= 10"""

STOPWORD_CANDIDATES = f"""
WITH spread AS (
    SELECT word, sum(posts)::BIGINT AS posts, count(*) AS communities, sum(-p * ln(p)) AS entropy
    FROM (SELECT *, posts / sum(posts) OVER (PARTITION BY word) AS p FROM {_COMMUNITY_KEYWORD_COUNTS})
    GROUP BY word HAVING communities >= 2)
SELECT *, (row_number() OVER (ORDER BY round(entropy, 9) DESC, word))::INT AS rank FROM spread QUALIFY rank <= 100"""

COMMUNITY_SIMILARITY = f"""
WITH vectors AS (SELECT *, sqrt(sum(count * count) OVER (PARTITION BY community)) AS norm FROM {_COMMUNITY_KEYWORD_COUNTS}),
pairs AS (
    SELECT a.community, b.community AS neighbour, sum(a.count * b.count) / (a.norm * b.norm) AS similarity
    FROM vectors a JOIN vectors b ON a.word = b.word AND a.community <> b.community
    GROUP BY a.community, b.community, a.norm, b.norm)
SELECT community,
       (row_number() OVER (PARTITION BY community ORDER BY round(similarity, 9) DESC, neighbour))::INT AS rank,
       neighbour, similarity, neighbour IN (SELECT lower(community) FROM communities) AS neighbour_listed
FROM pairs QUALIFY rank <= 5"""

CROSSPOSTED_TITLES = f"""
SELECT trim(lower(title), ' ') AS title_key, count(*) AS posts, count(DISTINCT community) AS communities,
       first(post_id ORDER BY fetched_at, post_id) AS first_post_id,
       first(community ORDER BY fetched_at, post_id) AS first_community,
       min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM {FIRST_SEEN_POSTS} WHERE title_key <> '' GROUP BY title_key HAVING count(DISTINCT community) >= 2"""

CROSSPOST_FLOWS = f"""
WITH traced AS (
    SELECT *, first(community) OVER w AS origin, epoch_us(fetched_at) - first(epoch_us(fetched_at)) OVER w AS delay
    FROM (SELECT *, trim(lower(title), ' ') AS title_key FROM {FIRST_SEEN_POSTS}) WHERE title_key <> ''
    WINDOW w AS (PARTITION BY title_key ORDER BY fetched_at, post_id))
SELECT origin, community, count(*) AS titles, sum(n)::BIGINT AS posts, avg(delay) / 1e6 AS mean_delay_seconds
FROM (SELECT origin, community, title_key, count(*) AS n, min(delay) AS delay FROM traced GROUP BY ALL)
WHERE origin <> community GROUP BY origin, community"""

KEYWORD_SPREAD = f"""
WITH reached AS (
    SELECT word, community, min(fetched_at) AS seen, min(min(fetched_at)) OVER (PARTITION BY word) AS began
    FROM {keywords(FETCHES)} GROUP BY word, community)
SELECT word, first(community ORDER BY seen, community) AS origin_community, min(seen) AS first_seen_at,
       list_sort(list(seen))[5] AS fifth_seen_at, count(*) AS communities,
       count(*) FILTER (seen <= began + INTERVAL 24 HOUR) AS first_day_communities
FROM reached GROUP BY word HAVING count(*) >= 5"""
