"""Brute-force DuckDB SQL reference implementations of this package's joins, used in tests."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[n : n + 4], ' ')
        FOR n IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
    FROM worded
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
"""

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, ' ' || regexp_replace(lower(text), '[^\pL\pM\pN]+', ' ', 'g') || ' ' AS spaced
    FROM documents
), worded AS (
    SELECT DISTINCT item_id, text, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM benchmark
), items AS (
    SELECT item_id, list_distinct([' ' || array_to_string(words[n : n + 4], ' ') || ' '
        FOR n IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingles
    FROM worded
    WHERE len(words) > 0
), compared AS (
    SELECT doc_id, item_id, len(shingles) AS size,
        len([shingle FOR shingle IN shingles IF contains(spaced, shingle)]) AS overlap
    FROM texts, items
), matches AS (
    SELECT * FROM compared WHERE 100 * overlap >= 75 * size
)
SELECT doc_id, count(size) > 0 AS contaminated, count(size) AS n_items,
    coalesce(max(overlap / size), 0) AS containment,
    coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS items
FROM texts LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
"""
