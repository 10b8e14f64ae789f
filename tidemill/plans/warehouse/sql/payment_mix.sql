-- uses: live_orders
SELECT
    payment_type_description,
    count(*) AS total_orders,
    sum(paid)::DECIMAL(18, 2) AS total_revenue,
    (round(sum(paid) * 100 / count(paid)) / 100)::DECIMAL(18, 2) AS avg_order_value,
    round(sum(max_installments) * 10 / count(max_installments)) / 10 AS avg_max_installments
FROM live_orders
JOIN dim_payment_type ON payment_type_sk = primary_payment_type_sk
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, 1
