"""DuckDB SQL reference for :func:`visitcast.llm.queries.minhash_components`, using an exact all-pairs comparison."""

from string import ascii_lowercase, ascii_uppercase

from visitcast.llm.documents import WORD_PATTERN

MINHASH_COMPONENTS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id,
        regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD_PATTERN}') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda skipped: array_to_string(words[skipped + 1 : skipped + 5], ' ')
    )) AS shingle
    FROM texts WHERE len(words) > 0),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles FROM shingles),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS neighbour
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, coalesce(max(n_shingles), 0) AS n_shingles, min(origin) AS component_id, doc_id = component_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n_shingles FROM sized) USING (doc_id)
GROUP BY doc_id
"""
