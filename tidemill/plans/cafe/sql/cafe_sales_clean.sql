-- uses: kept_sales
SELECT * EXCLUDE (was_repaired)
FROM kept_sales
