-- uses: completed_orders
SELECT
    customer_state,
    count(*) AS total_orders,
    sum(is_late_delivery)::BIGINT AS late_deliveries,
    round(late_deliveries * 1000 / total_orders) / 10 AS late_pct,
    round(sum(shipping_days) * 10 / count(shipping_days)) / 10 AS avg_shipping_days,
    round(sum(review_score) * 100 / count(review_score)) / 100 AS avg_review_score
FROM completed_orders
JOIN dim_customer USING (customer_sk)
GROUP BY customer_state
HAVING count(*) >= 50
ORDER BY late_pct DESC, customer_state NULLS FIRST
