-- uses: records, requests
WITH judged AS (
    SELECT
        *,
        CASE
            WHEN title IS NULL OR owner_id IS NULL THEN 'invalid'
            WHEN owner_id NOT IN (SELECT id FROM records WHERE resource = 'users')
                THEN 'unknown_user'
            ELSE 'inserted'
        END AS outcome
    FROM requests
    WHERE method = 'POST' AND resource = 'projects'
)
SELECT line_id, outcome FROM judged WHERE outcome <> 'inserted'
UNION ALL BY NAME
SELECT
    line_id,
    outcome,
    (SELECT coalesce(max(id), 0) FROM records WHERE resource = 'projects')
        + row_number() OVER (ORDER BY line_id) AS project_id,
    title,
    description,
    owner_id
FROM judged
WHERE outcome = 'inserted'
