-- uses: fact_orders
-- The orders that were not canceled, with their revenue as "paid".
SELECT fact_orders.*, total_payment_value AS paid
FROM fact_orders
JOIN dim_order_status USING (order_status_sk)
WHERE is_canceled = 0
