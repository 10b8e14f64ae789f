-- uses: fact_orders, dim_product, dim_seller
SELECT
    row_number() OVER (ORDER BY order_id, order_item_id) AS order_item_sk,
    order_id,
    order_item_id,
    customer_sk,
    product_sk,
    seller_sk,
    coalesce(order_status_sk, 6) AS order_status_sk,
    coalesce(purchase_date_sk, -1) AS purchase_date_sk,
    coalesce(
        CASE WHEN regexp_full_match(left(shipping_limit_date, 10), '\d{4}-\d\d?-\d\d?')
            THEN strftime(TRY_CAST(left(shipping_limit_date, 10) AS DATE), '%Y%m%d')::INT
        END,
        -1
    ) AS shipping_limit_date_sk,
    price,
    freight_value,
    (coalesce(price, 0) + coalesce(freight_value, 0))::DECIMAL(18, 2) AS total_item_value,
    1 AS item_count
FROM order_items
LEFT JOIN fact_orders USING (order_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_seller USING (seller_id)
