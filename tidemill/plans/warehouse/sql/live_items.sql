-- The items whose order is unknown or was not canceled.
SELECT order_items.*
FROM order_items
LEFT JOIN shop_orders USING (order_id)
WHERE order_status IS DISTINCT FROM 'canceled'
