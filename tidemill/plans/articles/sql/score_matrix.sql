-- uses: word_uses
-- Every ordered pair of different articles by brute force. "closeness" ranks without rounding.
SELECT
    a.doc_id AS query_id,
    b.doc_id,
    coalesce(shared, 0)::INT AS shared_words,
    shared_words / sqrt(greatest(a.distinct_words::BIGINT * b.distinct_words, 1)) AS score,
    shared_words::BIGINT * shared_words / greatest(b.distinct_words, 1) AS closeness,
    a.distinct_words::BIGINT * b.distinct_words AS size_product
FROM article_tokens AS a
JOIN article_tokens AS b ON a.doc_id <> b.doc_id
LEFT JOIN (
    SELECT x.doc_id AS first_id, y.doc_id AS second_id, count(*) AS shared
    FROM word_uses AS x
    JOIN word_uses AS y USING (word)
    GROUP BY ALL
) ON first_id = a.doc_id AND second_id = b.doc_id
