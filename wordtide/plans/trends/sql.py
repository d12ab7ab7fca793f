"""DuckDB SQL reference implementations of the trend queries."""

from wordtide.plans.sql import (
    LATEST_BATCH,
    POSTS,
    STOP_WORDS,
    keywords,
    label,
    runs,
    tokens,
)

_HISTORY_KEYWORDS = keywords("post_history")

KEYWORDS_CSV = f"SELECT word, count(*) AS count FROM {_HISTORY_KEYWORDS} GROUP BY word"

TRENDING_KEYWORDS = f"SELECT *, row_number() OVER (ORDER BY count DESC, word) AS rank FROM ({KEYWORDS_CSV})"

TREND_REPORT = (
    f"SELECT word, count(*) AS count FROM {keywords(LATEST_BATCH)} GROUP BY word"
)

EMPTY_INPUT_GUARD = TREND_REPORT

DEDUPLICATED_KEYWORDS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY title, created_utc ORDER BY batch_at DESC, text_content DESC) AS copy_no
    FROM post_history),
counts AS (
    SELECT word, count(*) FILTER (copy_no = 1) AS count, count(*) AS stored_count
    FROM {keywords('numbered')} GROUP BY word)
SELECT *, row_number() OVER (ORDER BY count DESC, word) AS rank FROM counts"""

HOT_KEYWORDS = f"""
WITH aged AS (
    SELECT word, (SELECT epoch_us(max(batch_at)) / 1e6 FROM post_history) - epoch_us(batch_at) / 1e6 AS age
    FROM {_HISTORY_KEYWORDS})
SELECT *, (row_number() OVER (ORDER BY round(heat, 6) DESC, word))::INT AS rank
FROM (SELECT word, count(*) AS count, sum(0.5 ** (age / 21600)) AS heat FROM aged GROUP BY word)
QUALIFY rank <= 100"""

_BATCH_RANKS = f"""(
    SELECT batch_at, word, count(*) AS count,
           (row_number() OVER (PARTITION BY batch_at ORDER BY count(*) DESC, word))::INT AS rank
    FROM {_HISTORY_KEYWORDS} GROUP BY batch_at, word)"""

TOP_KEYWORDS = f"""
SELECT batch_at, rank, {label('batch_at')} AS batch_label, word, count FROM {_BATCH_RANKS} WHERE rank <= 3"""

RANK_CHANGES = f"""
WITH charts AS (SELECT batch_at, word, rank FROM {_BATCH_RANKS} WHERE rank <= 20),
batches AS (SELECT batch_at, lag(batch_at) OVER (ORDER BY batch_at) AS before FROM post_history GROUP BY batch_at),
previous AS (
    SELECT batches.batch_at, word, rank AS previous_rank FROM batches JOIN charts ON charts.batch_at = before)
SELECT batch_at, word, rank, previous_rank,
       CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
            WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down' ELSE 'same' END AS movement
FROM charts FULL JOIN previous USING (batch_at, word)"""

RISING_KEYWORDS = f"""
WITH aged AS (
    SELECT word, ((SELECT epoch_us(max(batch_at)) FROM post_history) - epoch_us(batch_at)) // 86400000000 AS age
    FROM {_HISTORY_KEYWORDS}),
counts AS (
    SELECT word, count(*) FILTER (age = 0) AS recent_count, count(*) FILTER (age = 1) AS earlier_count,
           (recent_count + 1) / (earlier_count + 1) AS growth
    FROM aged GROUP BY word HAVING recent_count >= 5)
SELECT *, (row_number() OVER (ORDER BY growth DESC, word))::INT AS rank FROM counts QUALIFY rank <= 100"""

_DAILY_COUNTS = f"(SELECT word, batch_at::DATE AS batch_day, count(*) AS n FROM {_HISTORY_KEYWORDS} GROUP BY ALL)"
_ZERO_FILLED_DAILY_CTES = f"""
daily AS {_DAILY_COUNTS},
span AS (SELECT min(batch_at)::DATE AS first_day, max(batch_at)::DATE - first_day + 1 AS days FROM post_history),
calendar AS (
    SELECT word, unnest(range((SELECT days FROM span))) AS day_no FROM (SELECT DISTINCT word FROM daily)),
series AS (
    SELECT word, day_no, batch_day, coalesce(n, 0) AS n
    FROM (SELECT *, (SELECT first_day FROM span) + day_no::INT AS batch_day FROM calendar)
    LEFT JOIN daily USING (word, batch_day))"""

KEYWORD_BURSTS = f"""
WITH {_ZERO_FILLED_DAILY_CTES}
SELECT word, batch_day, n AS count, avg(n) OVER w AS baseline_mean,
       (n - baseline_mean) / greatest(1, stddev_pop(n) OVER w) AS z_score
FROM series WINDOW w AS (PARTITION BY word ORDER BY day_no ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY day_no >= 7 AND n >= 5 AND round(z_score, 6) >= 3"""

KEYWORD_FORECAST = f"""
WITH {_ZERO_FILLED_DAILY_CTES}
SELECT word, sum(n)::BIGINT AS count, round(regr_slope(n, day_no), 6) + 0 AS slope,
       round(greatest(0, regr_intercept(n, day_no) + regr_slope(n, day_no) * count(*)), 6) AS forecast
FROM series GROUP BY word HAVING count(*) FILTER (n > 0) >= 3"""

KEYWORD_LIFECYCLE = f"""
WITH islands AS (
    SELECT *, batch_day - (row_number() OVER (PARTITION BY word ORDER BY batch_day))::INT AS island FROM {_DAILY_COUNTS})
SELECT word, sum(n)::BIGINT AS count, min(batch_day) AS first_day, max(batch_day) AS last_day,
       count(*)::INT AS active_days, first(batch_day ORDER BY n DESC, batch_day) AS peak_day,
       max(n) AS peak_count, max(streak)::INT AS longest_streak
FROM (SELECT *, count(*) OVER (PARTITION BY word, island) AS streak FROM islands) GROUP BY word"""

TREND_BACKFILL = f"""
WITH numbered AS (SELECT *, batch_at::DATE AS batch_day, row_number() OVER () AS row_no FROM post_history)
SELECT batch_day, word, count(*) AS count, count(DISTINCT row_no) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY batch_day) AS share
FROM {keywords('numbered')} GROUP BY batch_day, word"""

TRENDING_PHRASES = rf"""
WITH texts AS (
    SELECT batch_day, {runs('text')} AS found, row_number() OVER () AS text_no
    FROM (SELECT batch_at::DATE AS batch_day, unnest([title, text_content]) AS text FROM post_history)),
marked AS (
    SELECT batch_day, text_no, place,
           CASE WHEN NOT regexp_matches(run, '\p{{Nd}}') AND run NOT IN {STOP_WORDS} THEN run END AS word
    FROM (SELECT batch_day, text_no, unnest(found) AS run, unnest(range(len(found))) AS place FROM texts)),
joined AS (
    SELECT batch_day, word || ' ' || lead(word) OVER w AS two, two || ' ' || lead(word, 2) OVER w AS three
    FROM marked WINDOW w AS (PARTITION BY text_no ORDER BY place))
SELECT batch_day, phrase_length,
       (row_number() OVER (PARTITION BY batch_day, phrase_length ORDER BY count(*) DESC, phrase))::INT AS rank,
       phrase, count(*) AS count
FROM (SELECT batch_day, unnest([2, 3]) AS phrase_length, unnest([two, three]) AS phrase FROM joined)
WHERE phrase IS NOT NULL GROUP BY batch_day, phrase_length, phrase QUALIFY rank <= 20"""

KEYWORD_INDEX = f"""
WITH placed AS (
    SELECT post_id, title_length, unnest(found) AS word, unnest(range(len(found))) AS place
    FROM (SELECT post_id, len({tokens('title')}) AS title_length, {tokens()} AS found FROM {POSTS})),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY place) AS position
    FROM placed WHERE word NOT IN {STOP_WORDS})
SELECT word, post_id, count(*)::INT AS occurrences, min(position)::INT AS first_position,
       bool_or(place < title_length) AS in_title
FROM numbered GROUP BY word, post_id"""

TREND_EXAMPLE_POSTS = f"""
WITH hits AS (
    SELECT post_id, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS n,
           sum(count(*)) OVER (PARTITION BY post_id) AS size, (SELECT count(*) FROM {POSTS}) AS posts,
           sum(count(*)) OVER () AS total
    FROM {keywords(POSTS)} GROUP BY post_id, word),
leading_words AS (SELECT word FROM hits GROUP BY word ORDER BY sum(f) DESC, word LIMIT 10),
scored AS (
    SELECT word, post_id,
           ln(1 + (posts - n + 0.5) / (n + 0.5))
           * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / (total / posts))) AS relevance
    FROM hits SEMI JOIN leading_words USING (word))
SELECT word, (row_number() OVER (PARTITION BY word ORDER BY round(relevance, 9) DESC, post_id))::INT AS rank,
       post_id, relevance
FROM scored QUALIFY rank <= 5"""
