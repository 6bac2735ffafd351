"""Equivalent DuckDB queries for the jobs that can be expressed in SQL."""

CONTAMINATION_REPORT = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
worded AS MATERIALIZED (
    SELECT row_number() OVER () AS line, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
windows AS MATERIALIZED (
    SELECT id AS item_id, size, array_to_string(words[start : start + size - 1], ' ') AS phrase
    FROM (
        SELECT *, least(len(words), 10) AS size, unnest(range(1, len(words) - size + 2)) AS start
        FROM worded WHERE is_item AND len(words) > 0
    )
),
places AS (
    SELECT line, start, size, array_to_string(words[start : start + size - 1], ' ') AS phrase
    FROM (
        SELECT *, unnest(range(1, len(words) - size + 2)) AS start
        FROM (
            SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size
            FROM worded WHERE NOT is_item
        )
    )
),
hits AS (
    SELECT line, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT line, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
        FROM places JOIN windows USING (size, phrase)
    )
    GROUP BY line
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.line IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (line)
WHERE NOT is_item
"""

SIMILAR_EMBEDDING_GROUPS = """
WITH RECURSIVE comparable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM comparable a JOIN comparable b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.98
),
reach AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reach.vec_id, links.other FROM reach JOIN links ON reach.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reach
GROUP BY vec_id
"""
