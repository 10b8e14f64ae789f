-- uses: score_matrix
SELECT query_id AS doc_id_a, doc_id AS doc_id_b, shared_words, score
FROM score_matrix
WHERE query_id < doc_id
    AND shared_words > 0
    AND 25::BIGINT * shared_words * shared_words >= 16 * size_product
