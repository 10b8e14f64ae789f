-- uses: article_tokens
SELECT doc_id, unnest(list_distinct(words)) AS word
FROM article_tokens
