-- uses: fact_orders, dim_date
SELECT
    year,
    quarter,
    seller_state,
    customer_state,
    sum(items)::BIGINT AS items_sold,
    sum(price)::DECIMAL(18, 2) AS item_revenue,
    sum(freight)::DECIMAL(18, 2) AS total_freight,
    count(*) AS total_orders,
    count(*) FILTER (is_late_delivery = 1) AS late_orders,
    round(sum(shipping_days) * 10 / count(shipping_days)) / 10 AS avg_shipping_days
FROM (
    SELECT
        order_id, seller_state,
        count(*) AS items, sum(price) AS price, sum(freight_value) AS freight
    FROM order_items
    LEFT JOIN sellers USING (seller_id)
    GROUP BY ALL
)
JOIN shop_orders USING (order_id)
JOIN fact_orders USING (order_id)
JOIN dim_date ON date_sk = purchase_date_sk
LEFT JOIN shop_customers USING (customer_id)
WHERE order_status = 'delivered'
GROUP BY ALL
ORDER BY year, quarter, seller_state NULLS FIRST, customer_state NULLS FIRST
