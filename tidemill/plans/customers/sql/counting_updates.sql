-- uses: staged_rows
-- The last update of each customer and day.
SELECT * EXCLUDE (load_date, file_kind, start_date, end_date, is_current), load_date AS start_date
FROM staged_rows
WHERE file_kind = 'update' AND customer_id IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id, load_date)
