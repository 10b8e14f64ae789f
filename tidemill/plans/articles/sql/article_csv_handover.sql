SELECT doc_id, nullif(source, '') AS title, nullif(text, '') AS content
FROM documents
