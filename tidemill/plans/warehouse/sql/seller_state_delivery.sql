-- uses: completed_orders
SELECT
    seller_state,
    count(*) AS total_items,
    round(sum(shipping_days) * 10 / count(shipping_days)) / 10 AS avg_shipping_days,
    round(sum(review_score) * 100 / count(review_score)) / 100 AS avg_review_score
FROM order_items
JOIN sellers USING (seller_id)
JOIN completed_orders USING (order_id)
GROUP BY ALL
ORDER BY avg_shipping_days DESC NULLS LAST, seller_state NULLS FIRST
