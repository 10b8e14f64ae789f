-- uses: customer_history_merge
SELECT
    customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY start_date NULLS FIRST, row_id))::INT
        AS version_no,
    row_id,
    customer_name,
    email,
    start_date,
    end_date,
    is_current
FROM customer_history_merge
WHERE customer_id IS NOT NULL
