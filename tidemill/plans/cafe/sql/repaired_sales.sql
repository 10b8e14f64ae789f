-- Each row as it came ("original"), once typed ("typed"), and with its gaps filled step by step.
SELECT
    original,
    typed,
    MAP {1.0::DOUBLE: 'Cookie', 1.5: 'Tea', 2.0: 'Coffee', 5.0: 'Salad'} AS item_at,
    coalesce(typed.price_per_unit, MAP {
        'Cookie': 1.0, 'Tea': 1.5, 'Coffee': 2.0, 'Juice': 3.0,
        'Cake': 3.0, 'Sandwich': 4.0, 'Smoothie': 4.0, 'Salad': 5.0
    }[typed.item]) AS first_price,
    coalesce(typed.item, item_at[first_price]) AS first_item,
    coalesce(typed.total_spent, typed.quantity * first_price) AS first_total,
    coalesce(typed.quantity, first_total / nullif(first_price, 0)) AS quantity,
    coalesce(first_price, first_total / nullif(quantity, 0)) AS price_per_unit,
    coalesce(first_item, item_at[price_per_unit]) AS item,
    coalesce(first_total, quantity * price_per_unit) AS total_spent,
    typed.transaction_id,
    typed.payment_method,
    typed.sale_location,
    typed.transaction_date,
    if(item IS NULL, ['item'], [])
        || if(quantity IS NULL, ['quantity'], [])
        || if(price_per_unit IS NULL, ['price_per_unit'], [])
        || if(total_spent IS NULL, ['total_spent'], [])
        || if(typed.transaction_date IS NULL, ['transaction_date'], []) AS missing_columns
FROM (
    SELECT original, {
        transaction_id: transaction_id,
        item: item,
        quantity: TRY_CAST(regexp_extract(quantity, '^[+-]?\d+(\.\d+)?$') AS DOUBLE),
        price_per_unit: TRY_CAST(regexp_extract(price_per_unit, '^[+-]?\d+(\.\d+)?$') AS DOUBLE),
        total_spent: TRY_CAST(regexp_extract(total_spent, '^[+-]?\d+(\.\d+)?$') AS DOUBLE),
        payment_method: payment_method,
        sale_location: sale_location,
        transaction_date: TRY_CAST(regexp_extract(transaction_date, '^\d{4}-\d\d-\d\d$') AS DATE)
    } AS typed
    FROM (
        SELECT
            cafe_sales AS original,
            CASE WHEN COLUMNS(*) NOT IN ('', 'ERROR', 'UNKNOWN') THEN COLUMNS(*) END
        FROM cafe_sales
    )
)
