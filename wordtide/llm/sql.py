"""DuckDB equivalents of the queries expressible in SQL. They compare all pairs, so use them only on small tables."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[place : place + 4], ' ') FOR place IN generate_series(1, greatest(len(words) - 4, 1))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS shared
          FROM shingles l JOIN shingles r USING (shingle) GROUP BY ALL)
    JOIN sizes l ON l.doc_id = a JOIN sizes r ON r.doc_id = b
    WHERE 100 * shared >= 75 * (l.n_shingles + r.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""
