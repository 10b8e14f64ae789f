-- uses: fact_orders
SELECT fact_orders.*
FROM fact_orders
JOIN dim_order_status USING (order_status_sk)
WHERE is_completed = 1
