"""Brute-force DuckDB reference SQL for the corpus queries that have a single correct result."""

EXACT_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT
    asked.vec_id AS query_id,
    (row_number() OVER (
        PARTITION BY asked.vec_id ORDER BY list_dot_product(asked.vector, held.vector) DESC, held.vec_id
    ))::INTEGER AS rank,
    held.vec_id,
    list_dot_product(asked.vector, held.vector)::BIGINT AS score
FROM vectors asked JOIN vectors held ON asked.vec_id != held.vec_id
WHERE asked.vec_id % 50 = 0
QUALIFY rank <= 5
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '\S+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)), lambda first: hash(words[first:first + 4])
    )) AS shingle
    FROM worded
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, other_id FROM links
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, class_id, n_links
FROM (SELECT doc_id, min(other_id) AS class_id FROM reached GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""
