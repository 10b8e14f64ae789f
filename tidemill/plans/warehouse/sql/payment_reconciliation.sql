-- uses: order_payment_rollup, order_item_rollup
SELECT
    order_id,
    coalesce(total_payment_value, 0) AS paid,
    coalesce(total_order_value, 0) AS ordered,
    (paid - ordered)::DECIMAL(18, 2) AS difference,
    CASE
        WHEN num_payment_methods IS NULL THEN 'no_payments'
        WHEN num_items IS NULL THEN 'no_items'
        WHEN paid > ordered THEN 'overpaid'
        ELSE 'underpaid'
    END AS finding
FROM shop_orders
LEFT JOIN order_payment_rollup USING (order_id)
LEFT JOIN order_item_rollup USING (order_id)
WHERE paid <> ordered
