-- uses: live_items
SELECT
    seller_id,
    seller_city,
    seller_state,
    count(*) AS items_sold,
    sum(price)::DECIMAL(18, 2) AS total_revenue,
    (round(sum(price) * 100 / count(price)) / 100)::DECIMAL(18, 2) AS avg_item_price
FROM live_items
JOIN sellers USING (seller_id)
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, seller_id
LIMIT 10
