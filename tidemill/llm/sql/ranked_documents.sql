-- BM25 in integers for every benchmark item and document, and each item's best fifty.
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
uses AS (
    SELECT kind, id, term, count(*) AS tf
    FROM (
        SELECT
            kind,
            id,
            unnest(regexp_extract_all(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
            )) AS term
        FROM texts
    )
    GROUP BY ALL
),
postings AS (
    SELECT
        id AS doc_id,
        term,
        tf,
        sum(tf) OVER (PARTITION BY id) AS n_terms,
        count(*) OVER (PARTITION BY term) AS holders,
        count(DISTINCT id) OVER () AS documents,
        sum(tf) OVER () AS all_terms
    FROM uses
    WHERE kind = 'document'
),
scores AS (
    SELECT
        id AS item_id,
        doc_id,
        sum(
            floor(1000 * ln((2 * documents + 2) / (2 * holders + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n_terms * documents // all_terms)))
        )::BIGINT AS score
    FROM (SELECT id, term FROM uses WHERE kind = 'item')
    JOIN postings USING (term)
    GROUP BY ALL
)
SELECT
    item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id,
    score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
