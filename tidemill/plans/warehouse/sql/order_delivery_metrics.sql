-- uses: dated_orders
SELECT
    order_id,
    coalesce(strftime(order_purchase_timestamp, '%Y%m%d')::INT, -1) AS purchase_date_sk,
    coalesce(strftime(order_approved_at, '%Y%m%d')::INT, -1) AS approved_date_sk,
    coalesce(strftime(order_delivered_carrier_date, '%Y%m%d')::INT, -1)
        AS delivered_carrier_date_sk,
    coalesce(strftime(order_delivered_customer_date, '%Y%m%d')::INT, -1)
        AS delivered_customer_date_sk,
    coalesce(strftime(order_estimated_delivery_date, '%Y%m%d')::INT, -1)
        AS estimated_delivery_date_sk,
    (order_delivered_customer_date - order_purchase_timestamp)::INT AS shipping_days,
    if(order_delivered_customer_date > order_estimated_delivery_date, 1, 0) AS is_late_delivery
FROM dated_orders
