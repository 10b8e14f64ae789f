-- uses: versions_by_stage
SELECT stage, is_current, count(*) AS row_count
FROM versions_by_stage
GROUP BY ALL
