-- uses: live_orders
SELECT
    customer_state,
    count(*) AS total_orders,
    sum(paid)::DECIMAL(18, 2) AS total_revenue,
    (round(sum(paid) * 100 / count(paid)) / 100)::DECIMAL(18, 2) AS avg_order_value
FROM live_orders
JOIN dim_customer USING (customer_sk)
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, customer_state NULLS FIRST
