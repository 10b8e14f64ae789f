SELECT
    order_id,
    sum(price)::DECIMAL(18, 2) AS total_items_price,
    sum(freight_value)::DECIMAL(18, 2) AS total_freight_value,
    (coalesce(sum(price), 0) + coalesce(sum(freight_value), 0))::DECIMAL(18, 2)
        AS total_order_value,
    count(*)::INT AS num_items,
    count(DISTINCT seller_id)::INT AS num_distinct_sellers
FROM order_items
GROUP BY order_id
