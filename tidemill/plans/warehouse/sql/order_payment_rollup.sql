SELECT
    order_id,
    sum(payment_value)::DECIMAL(18, 2) AS total_payment_value,
    count(payment_sequential)::INT AS num_payment_methods,
    max(payment_installments) AS max_installments,
    coalesce(
        first(
            CASE WHEN payment_type IN ('credit_card', 'boleto', 'voucher', 'debit_card')
                THEN payment_type
            END
            ORDER BY payment_value DESC, payment_sequential NULLS LAST, payment_type NULLS LAST
        ) FILTER (payment_value IS NOT NULL),
        'not_defined'
    ) AS primary_payment_type
FROM order_payments
GROUP BY order_id
