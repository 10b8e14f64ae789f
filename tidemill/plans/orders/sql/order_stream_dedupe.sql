-- uses: accepted_orders
SELECT DISTINCT arrived_at::DATE AS arrival_date, line_text, order_id
FROM accepted_orders
