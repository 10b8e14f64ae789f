-- Every usable date in the sources, with the name of its column.
SELECT source_column, TRY_CAST(left(text, 10) AS DATE) AS day
FROM (
    (UNPIVOT (SELECT COLUMNS('_(timestamp|at|date)$') FROM shop_orders)
        ON COLUMNS(*) INTO NAME source_column VALUE text)
    UNION ALL SELECT 'review_creation_date', review_creation_date FROM order_reviews
    UNION ALL SELECT 'review_answer_timestamp', review_answer_timestamp FROM order_reviews
    UNION ALL SELECT 'shipping_limit_date', shipping_limit_date FROM order_items
)
WHERE regexp_full_match(left(text, 10), '\d{4}-\d\d?-\d\d?') AND day IS NOT NULL
