-- uses: live_orders
SELECT customer_unique_id, sum(paid) AS spend
FROM live_orders
JOIN dim_customer USING (customer_sk)
GROUP BY ALL
