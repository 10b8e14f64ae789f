-- uses: records, requests
WITH judged AS (
    SELECT
        *,
        CASE
            WHEN title IS NULL OR project_id IS NULL OR (assigns AND assigned_to IS NULL)
                THEN 'invalid'
            WHEN project_id NOT IN (SELECT id FROM records WHERE resource = 'projects')
                THEN 'unknown_project'
            WHEN assigns AND assigned_to NOT IN (SELECT id FROM records WHERE resource = 'users')
                THEN 'unknown_user'
            ELSE 'inserted'
        END AS outcome
    FROM requests
    WHERE method = 'POST' AND resource = 'tasks'
)
SELECT line_id, outcome FROM judged WHERE outcome <> 'inserted'
UNION ALL BY NAME
SELECT
    line_id,
    outcome,
    (SELECT coalesce(max(id), 0) FROM records WHERE resource = 'tasks')
        + row_number() OVER (ORDER BY line_id) AS task_id,
    title,
    description,
    if('status' IN named, status, 'pending') AS status,
    project_id,
    assigned_to
FROM judged
WHERE outcome = 'inserted'
