-- uses: records, requests
-- A stored row counts as a first patch that names every field.
SELECT
    id AS task_id,
    last(title ORDER BY line_id NULLS FIRST) FILTER ('title' IN named) AS title,
    last(description ORDER BY line_id NULLS FIRST) FILTER ('description' IN named) AS description,
    last(status ORDER BY line_id NULLS FIRST) FILTER ('status' IN named) AS status,
    first(project_id ORDER BY line_id NULLS FIRST) AS project_id,
    last(assigned_to ORDER BY line_id NULLS FIRST) FILTER ('assigned_to' IN named) AS assigned_to,
    count(line_id) AS patches_applied
FROM (
    SELECT *, ['title', 'description', 'status', 'assigned_to'] AS named FROM records
    UNION ALL BY NAME
    SELECT *
    FROM requests
    WHERE method = 'PUT'
        AND named IS NOT NULL
        AND NOT ('title' IN named AND title IS NULL)
        AND (NOT assigns OR assigned_to IN (SELECT id FROM records WHERE resource = 'users'))
)
WHERE resource = 'tasks'
GROUP BY id
HAVING count(*) > count(line_id)
