-- uses: live_items, dim_product
SELECT
    product_category_name_english,
    count(*) AS items_sold,
    sum(price)::DECIMAL(18, 2) AS total_revenue,
    (round(sum(price) * 100 / count(price)) / 100)::DECIMAL(18, 2) AS avg_price,
    sum(freight_value)::DECIMAL(18, 2) AS total_freight
FROM live_items
JOIN dim_product USING (product_id)
WHERE product_category_name_english IS NOT NULL
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, 1
LIMIT 15
