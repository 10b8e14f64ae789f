-- uses: well_formed_orders
SELECT line_id, order_id, len(failed_rules) = 0 AS passed, failed_rules
FROM (
    SELECT
        *,
        if(customer_name IN ('N/A', 'null', 'None'), ['customer_name'], [])
        || if(email ~ '(?s).*@.*\..*' AND NOT regexp_matches(email, '@@| '), [], ['email'])
        || if(quantity <= 0, ['quantity'], [])
        || if(price <= 0, ['price'], [])
        || if(
            status IN ('pending', 'shipped', 'delivered', 'cancelled', 'processing', 'returned'),
            [],
            ['status']
        ) AS failed_rules
    FROM well_formed_orders
)
