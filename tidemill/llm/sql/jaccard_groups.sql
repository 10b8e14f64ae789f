-- Groups linked by a Jaccard similarity of 0.85 or more on four-word shingles.
WITH RECURSIVE worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
sets AS (
    SELECT
        doc_id,
        list_distinct([
            array_to_string(words[start:start + 3], ' ')
            FOR start IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))
        ]) AS shingles
    FROM worded
),
postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM postings AS one
    JOIN postings AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached(doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = reached_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets
JOIN (SELECT doc_id, min(reached_id) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
