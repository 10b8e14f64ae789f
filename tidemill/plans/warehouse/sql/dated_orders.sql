-- Orders with each of their five date texts replaced by a date, or by null if unusable.
SELECT
    order_id,
    customer_id,
    order_status,
    CASE WHEN regexp_full_match(left(COLUMNS('_(timestamp|at|date)$'), 10), '\d{4}-\d\d?-\d\d?')
        THEN TRY_CAST(left(COLUMNS('_(timestamp|at|date)$'), 10) AS DATE)
    END
FROM shop_orders
