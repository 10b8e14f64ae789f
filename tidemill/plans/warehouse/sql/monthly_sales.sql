-- uses: live_orders, dim_date
SELECT
    year,
    month,
    month_name,
    count(*) AS total_orders,
    sum(paid)::DECIMAL(18, 2) AS total_revenue,
    (round(sum(paid) * 100 / count(paid)) / 100)::DECIMAL(18, 2) AS avg_order_value,
    sum(num_items)::BIGINT AS total_items_sold
FROM live_orders
JOIN dim_date ON date_sk = purchase_date_sk
GROUP BY ALL
ORDER BY year, month
