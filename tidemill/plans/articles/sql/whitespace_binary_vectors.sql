WITH indexed AS (
    SELECT doc_id, dense_rank() OVER (ORDER BY token) - 1 AS position
    FROM (
        SELECT DISTINCT doc_id, unnest(regexp_extract_all(lower(text), '[^\t-\r\x85\pZ]+')) AS token
        FROM documents
    )
)
SELECT
    doc_id,
    (SELECT count(DISTINCT position) FROM indexed) AS vocabulary_size,
    coalesce(list(position ORDER BY position) FILTER (position IS NOT NULL), []) AS word_indexes
FROM documents
LEFT JOIN indexed USING (doc_id)
GROUP BY doc_id
