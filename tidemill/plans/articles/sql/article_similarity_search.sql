-- uses: article_top_similar
SELECT *
FROM article_top_similar
WHERE query_id = 1
