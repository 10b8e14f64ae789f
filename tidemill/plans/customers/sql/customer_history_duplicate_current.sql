-- uses: versions_by_stage
SELECT stage, customer_id, count(*) AS current_rows
FROM versions_by_stage
WHERE is_current = '1'
GROUP BY ALL
HAVING count(*) > 1
