-- uses: fact_orders
SELECT
    order_id,
    order_status_sk,
    purchase_date_sk,
    total_payment_value,
    max_installments,
    total_order_value,
    num_items,
    review_score,
    has_review
FROM fact_orders
