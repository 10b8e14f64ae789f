-- uses: accepted_orders
SELECT
    * EXCLUDE (line_id, file_name, arrived_at, line_text),
    strftime(arrived_at, '%Y') AS year,
    strftime(arrived_at, '%m') AS month,
    strftime(arrived_at, '%d') AS day
FROM accepted_orders
