-- uses: live_orders, dim_product
SELECT
    product_category_name_english,
    count(*) AS items_sold,
    sum(price)::DECIMAL(18, 2) AS total_revenue,
    round(sum(review_score) * 100 / count(*)) / 100 AS avg_review_score,
    round(sum(shipping_days) * 10 / count(shipping_days)) / 10 AS avg_shipping_days
FROM order_items
JOIN live_orders USING (order_id)
JOIN dim_product USING (product_id)
WHERE review_score IS NOT NULL AND product_category_name_english IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 100
ORDER BY avg_review_score, 1
LIMIT 15
