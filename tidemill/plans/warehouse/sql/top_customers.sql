-- uses: live_orders
SELECT
    customer_unique_id,
    customer_city,
    customer_state,
    count(*) AS num_orders,
    sum(paid)::DECIMAL(18, 2) AS total_spent,
    round(sum(review_score) * 10 / count(review_score)) / 10 AS avg_review_score
FROM live_orders
JOIN dim_customer USING (customer_sk)
GROUP BY ALL
ORDER BY total_spent DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
LIMIT 20
