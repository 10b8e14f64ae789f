-- uses: source_dates
SELECT
    day AS activity_date,
    count(*) FILTER (source_column = 'order_purchase_timestamp') AS purchased,
    count(*) FILTER (source_column = 'order_approved_at') AS approved,
    count(*) FILTER (source_column = 'order_delivered_carrier_date') AS handed_to_carrier,
    count(*) FILTER (source_column = 'order_delivered_customer_date') AS delivered,
    count(*) FILTER (source_column = 'order_estimated_delivery_date') AS estimated,
    count(*) FILTER (source_column = 'review_creation_date') AS reviews_created,
    count(*) FILTER (source_column = 'review_answer_timestamp') AS reviews_answered,
    count(*) FILTER (source_column = 'shipping_limit_date') AS items_due
FROM source_dates
GROUP BY day
