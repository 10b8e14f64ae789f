-- uses: records, requests
SELECT
    line_id,
    resource,
    id AS wanted_id,
    records.id IS NOT NULL AS found,
    if(resource = 'users', username, records.title) AS label
FROM requests
LEFT JOIN records USING (resource, id)
WHERE method = 'GET' AND resource IN ('users', 'projects', 'tasks')
