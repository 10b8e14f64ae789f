-- uses: dated_orders
SELECT
    seller_id,
    year(first_day)::INT AS year,
    month(first_day)::INT AS month,
    revenue::DECIMAL(18, 2) AS revenue,
    round((revenue - base) * 100000 / nullif(base * 100, 0)) / 10 AS growth_pct
FROM (
    SELECT
        seller_id,
        date_trunc('month', order_purchase_timestamp) AS first_day,
        sum(price) AS revenue,
        lag(revenue) OVER (PARTITION BY seller_id ORDER BY first_day) AS base
    FROM order_items
    JOIN dated_orders USING (order_id)
    WHERE seller_id IS NOT NULL
        AND order_status IS DISTINCT FROM 'canceled'
        AND order_purchase_timestamp IS NOT NULL
    GROUP BY seller_id, first_day
)
