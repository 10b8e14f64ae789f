-- uses: kept_sales
SELECT
    stage,
    column_name,
    CASE
        WHEN stage = 'raw' THEN 'string'
        WHEN column_name IN ('quantity', 'price_per_unit', 'total_spent') THEN 'double'
        WHEN column_name = 'transaction_date' THEN 'date'
        ELSE 'string'
    END AS data_type,
    row_count,
    row_count - non_null_count AS null_count,
    non_null_count
FROM (
    SELECT 'raw' AS stage, count(*) AS row_count, count(nullif(COLUMNS(*), '')) FROM cafe_sales
    UNION ALL BY NAME
    SELECT 'typed' AS stage, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT typed.* FROM repaired_sales)
    UNION ALL BY NAME
    SELECT 'repaired' AS stage, count(*) AS row_count, count(COLUMNS(*)) FROM repaired_sales
    UNION ALL BY NAME
    SELECT 'final' AS stage, count(*) AS row_count, count(COLUMNS(*)) FROM kept_sales
)
UNPIVOT (non_null_count FOR column_name IN (
    transaction_id, item, quantity, price_per_unit, total_spent,
    payment_method, sale_location, transaction_date
))
