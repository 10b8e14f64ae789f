-- uses: word_uses
SELECT word, row_number() OVER (ORDER BY word) - 1 AS word_index
FROM word_uses
GROUP BY word
