-- uses: customer_history_merge
SELECT customer_id, row_id, customer_name, email, phone_number, address, start_date, end_date
FROM customer_history_merge
WHERE customer_id IS NOT NULL
    AND start_date <= DATE '2025-05-12'
    AND (end_date IS NULL OR end_date > DATE '2025-05-12')
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, row_id DESC) = 1
