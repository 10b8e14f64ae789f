-- uses: json_objects
-- The rows of all three exports, with the fields of any of them.
SELECT
    folder AS resource,
    id,
    doc ->> 'username' AS username,
    doc ->> 'title' AS title,
    doc ->> 'description' AS description,
    doc ->> 'status' AS status,
    TRY_CAST(regexp_extract(doc -> 'owner_id', '^-?\d+$') AS BIGINT) AS owner_id,
    TRY_CAST(regexp_extract(doc -> 'project_id', '^-?\d+$') AS BIGINT) AS project_id,
    TRY_CAST(regexp_extract(doc -> 'assigned_to', '^-?\d+$') AS BIGINT) AS assigned_to
FROM json_objects
WHERE folder <> 'requests' AND id IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY folder, id)
