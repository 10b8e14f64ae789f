-- uses: live_orders, dim_date
SELECT
    if(is_weekend = 1, 'Weekend', 'Weekday') AS day_type,
    count(*) AS total_orders,
    sum(paid)::DECIMAL(18, 2) AS total_revenue,
    (round(sum(paid) * 100 / count(paid)) / 100)::DECIMAL(18, 2) AS avg_order_value
FROM live_orders
JOIN dim_date ON date_sk = purchase_date_sk
GROUP BY ALL
