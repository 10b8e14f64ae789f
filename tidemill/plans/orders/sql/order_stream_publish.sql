-- uses: accepted_orders
SELECT
    line_id,
    printf(
        '{"order_id":%d,"customer_name":%s,"email":%s,"product":%s,"quantity":%d,"price":%s,'
            || '"order_date":%s,"shipping_address":%s,"status":%s}',
        order_id,
        to_json(customer_name),
        to_json(email),
        to_json(product),
        quantity,
        if(
            price >= 0.001 AND price < 1e7,
            price::VARCHAR,
            regexp_replace(printf('%.14E', price), '(\.\d+?)0*E\+?(-?)0*', '\1E\2')
        ),
        to_json(order_date),
        to_json(shipping_address),
        to_json(status)
    ) AS message,
    'python_streaming_generator' AS source_system,
    'ecommerce_orders' AS business_case,
    strftime(arrived_at, '%Y-%m-%d %H:%M:%S') AS ingestion_time,
    file_name AS original_filename
FROM accepted_orders
