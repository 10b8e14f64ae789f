-- uses: repaired_sales
SELECT
    transaction_id,
    item,
    quantity,
    price_per_unit,
    total_spent,
    coalesce(payment_method, 'Unknown') AS payment_method,
    coalesce(sale_location, 'Unknown') AS sale_location,
    transaction_date,
    ['Winter', 'Spring', 'Summer', 'Fall'][month(transaction_date) % 12 // 3 + 1] AS season,
    typed.item || typed.quantity || typed.price_per_unit || typed.total_spent IS NULL
        AS was_repaired
FROM repaired_sales
WHERE len(missing_columns) = 0
