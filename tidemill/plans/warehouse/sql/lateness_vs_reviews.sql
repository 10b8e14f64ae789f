-- uses: completed_orders
SELECT
    if(is_late_delivery = 1, 'Late', 'On Time') AS delivery_status,
    count(*) AS total_orders,
    round(sum(review_score) * 100 / count(*)) / 100 AS avg_review_score,
    round(sum(shipping_days) * 10 / count(shipping_days)) / 10 AS avg_shipping_days
FROM completed_orders
WHERE review_score IS NOT NULL
GROUP BY ALL
