-- uses: dim_customer, dim_order_status, dim_payment_type
-- uses: order_delivery_metrics, order_payment_rollup, order_item_rollup
SELECT
    row_number() OVER (ORDER BY order_id) AS order_sk,
    order_id,
    customer_sk,
    coalesce(order_status_sk, 6) AS order_status_sk,
    coalesce(payment_type_sk, 5) AS primary_payment_type_sk,
    COLUMNS('_date_sk$'),
    if(paid.order_id IS NULL, 0, total_payment_value) AS total_payment_value,
    coalesce(num_payment_methods, 0) AS num_payment_methods,
    if(paid.order_id IS NULL, 0, max_installments) AS max_installments,
    if(sold.order_id IS NULL, 0, total_items_price) AS total_items_price,
    if(sold.order_id IS NULL, 0, total_freight_value) AS total_freight_value,
    coalesce(total_order_value, 0) AS total_order_value,
    coalesce(num_items, 0) AS num_items,
    coalesce(num_distinct_sellers, 0) AS num_distinct_sellers,
    shipping_days,
    is_late_delivery,
    review_score,
    (review_score IS NOT NULL)::INT AS has_review,
    1 AS order_count
FROM shop_orders
JOIN order_delivery_metrics USING (order_id)
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_order_status USING (order_status)
LEFT JOIN order_payment_rollup AS paid USING (order_id)
LEFT JOIN dim_payment_type ON payment_type = primary_payment_type
LEFT JOIN order_item_rollup AS sold USING (order_id)
LEFT JOIN (
    SELECT order_id, review_score
    FROM order_reviews
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_seq DESC) = 1
) USING (order_id)
