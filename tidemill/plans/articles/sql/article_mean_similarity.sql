-- uses: score_matrix
SELECT doc_id, distinct_words, mean_score
FROM article_tokens
LEFT JOIN (SELECT query_id, avg(score) AS mean_score FROM score_matrix GROUP BY ALL)
    ON query_id = doc_id
