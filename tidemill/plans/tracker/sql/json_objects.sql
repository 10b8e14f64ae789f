-- The lines that are one JSON object, with that object's id if it is an integer.
SELECT folder, line_id, doc, TRY_CAST(regexp_extract(doc -> 'id', '^-?\d+$') AS BIGINT) AS id
FROM (SELECT *, TRY_CAST(line_text AS JSON) AS doc FROM landing_lines)
WHERE folder IN ('users', 'projects', 'tasks', 'requests') AND json_type(doc) = 'OBJECT'
