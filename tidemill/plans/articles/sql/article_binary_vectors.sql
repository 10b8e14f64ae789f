-- uses: article_vocabulary
SELECT
    doc_id,
    (SELECT count(*) FROM article_vocabulary) AS vocabulary_size,
    coalesce(list(word_index ORDER BY word_index) FILTER (word IS NOT NULL), []) AS word_indexes
FROM documents
LEFT JOIN word_uses USING (doc_id)
LEFT JOIN article_vocabulary USING (word)
GROUP BY doc_id
