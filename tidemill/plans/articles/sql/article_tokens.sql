SELECT
    doc_id,
    regexp_extract_all(regexp_replace(lower(coalesce(text, '')), '[^\pL ]', '', 'g'), '[^ ]+')
        AS words,
    len(words)::INT AS word_count,
    list_unique(words)::INT AS distinct_words
FROM documents
