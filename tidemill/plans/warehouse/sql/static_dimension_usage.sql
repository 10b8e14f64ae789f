-- uses: fact_orders
SELECT
    'dim_payment_type' AS dimension,
    payment_type_sk AS member_sk,
    payment_type AS member,
    payment_type_description AS description,
    NULL::INT AS is_completed,
    NULL::INT AS is_canceled,
    count(order_id) AS order_count
FROM dim_payment_type
LEFT JOIN fact_orders ON primary_payment_type_sk = payment_type_sk
GROUP BY ALL
UNION ALL
SELECT 'dim_order_status', dim_order_status.*, count(order_id)
FROM dim_order_status
LEFT JOIN fact_orders USING (order_status_sk)
GROUP BY ALL
