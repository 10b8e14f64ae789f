-- uses: json_objects
-- The requests, with the keys that the body names and its project and task fields.
SELECT
    line_id,
    doc ->> 'method' AS method,
    doc ->> 'resource' AS resource,
    id,
    if(json_type(doc, '$.body') = 'OBJECT', json_keys(doc, '$.body'), NULL) AS named,
    doc ->> '$.body.title' AS title,
    doc ->> '$.body.description' AS description,
    doc ->> '$.body.status' AS status,
    TRY_CAST(regexp_extract(doc -> '$.body.owner_id', '^-?\d+$') AS BIGINT) AS owner_id,
    TRY_CAST(regexp_extract(doc -> '$.body.project_id', '^-?\d+$') AS BIGINT) AS project_id,
    TRY_CAST(regexp_extract(doc -> '$.body.assigned_to', '^-?\d+$') AS BIGINT) AS assigned_to,
    (doc ->> '$.body.assigned_to') IS NOT NULL AS assigns
FROM json_objects
WHERE folder = 'requests'
