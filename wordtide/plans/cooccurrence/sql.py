"""DuckDB reference SQL for the co-occurrence queries."""

from wordtide.plans.sql import POSTS, keywords

_COUNT_CTES = f"""
mentions AS (SELECT DISTINCT post_id, word FROM {keywords(POSTS, 'title')}),
total AS (SELECT count(DISTINCT post_id) FROM submissions),
singles AS (SELECT word, count(*) AS posts FROM mentions GROUP BY word),
pairs AS (
    SELECT a.word AS word_a, b.word AS word_b, count(*) AS posts
    FROM mentions a JOIN mentions b ON a.post_id = b.post_id AND a.word <> b.word GROUP BY ALL),
links AS (
    SELECT pairs.*, a.posts AS posts_a, b.posts AS posts_b
    FROM pairs JOIN singles a ON a.word = word_a JOIN singles b ON b.word = word_b WHERE pairs.posts >= 2)"""

KEYWORD_PAIRS = f"""
WITH {_COUNT_CTES}
SELECT *, posts * (FROM total) / (posts_a * posts_b) AS lift FROM links WHERE word_a < word_b AND posts >= 3"""

FREQUENT_KEYWORD_SETS = f"""
WITH {_COUNT_CTES},
all_sets AS (
    SELECT word AS words, 1 AS set_size, posts FROM singles
    UNION ALL
    SELECT word_a || ' ' || word_b, 2, posts FROM pairs WHERE word_a < word_b
    UNION ALL
    SELECT concat_ws(' ', a.word, b.word, c.word), 3, count(*)
    FROM mentions a JOIN mentions b USING (post_id) JOIN mentions c USING (post_id)
    WHERE a.word < b.word AND b.word < c.word GROUP BY 1)
SELECT *, posts / (FROM total) AS support FROM all_sets WHERE posts >= greatest(2, ceil((FROM total) / 5000))"""

KEYWORD_CENTRALITY = f"""
WITH RECURSIVE {_COUNT_CTES},
nodes AS (SELECT word_a AS word, count(*) AS neighbours, sum(posts)::BIGINT AS strength FROM links GROUP BY 1),
ranks AS (
    SELECT word, 0 AS step, 1::DOUBLE AS centrality FROM nodes
    UNION ALL
    SELECT word_b, step + 1, 0.15 + 0.85 * sum(centrality * posts / strength)
    FROM ranks JOIN nodes USING (word) JOIN links ON word_a = word WHERE step < 20 GROUP BY word_b, step)
SELECT word, neighbours, strength, centrality FROM nodes JOIN ranks USING (word) WHERE step = 20"""

KEYWORD_CLUSTERS = f"""
WITH RECURSIVE {_COUNT_CTES},
strong AS (FROM links WHERE 10 * posts >= posts_a + posts_b - posts),
reach AS (
    SELECT word_a AS word, word_a AS origin FROM strong
    UNION
    SELECT word_b, origin FROM reach JOIN strong ON word_a = word WHERE origin < word_b),
named AS (SELECT word, min(origin) AS cluster FROM reach GROUP BY word)
SELECT word, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size, posts
FROM named JOIN singles USING (word)"""

KEYWORD_HOPS = f"""
WITH RECURSIVE {_COUNT_CTES},
reached (word, root, hops) USING KEY (word) AS (
    (SELECT word, word, 0 FROM singles ORDER BY posts DESC, word LIMIT 3)
    UNION ALL
    (SELECT word_b, min(root), min(hops) + 1 FROM reached JOIN links ON word_a = word
     WHERE word_b NOT IN (SELECT word FROM recurring.reached) GROUP BY word_b))
SELECT * FROM reached"""
