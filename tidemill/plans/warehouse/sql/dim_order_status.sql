SELECT * FROM (VALUES
    (1::BIGINT, 'delivered', 'Order delivered to customer', 1, 0),
    (2, 'shipped', 'Order shipped, in transit', 0, 0),
    (3, 'canceled', 'Order was canceled', 0, 1),
    (4, 'unavailable', 'Product unavailable', 0, 0),
    (5, 'invoiced', 'Invoice generated', 0, 0),
    (6, 'processing', 'Order is being processed', 0, 0),
    (7, 'created', 'Order created', 0, 0),
    (8, 'approved', 'Payment approved', 0, 0)
) AS members (order_status_sk, order_status, status_description, is_completed, is_canceled)
