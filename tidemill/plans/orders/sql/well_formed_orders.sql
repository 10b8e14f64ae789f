-- uses: checked_lines
SELECT
    line_id,
    TRY_CAST(f[1] AS BIGINT) AS order_id,
    f[2] AS customer_name,
    f[3] AS email,
    f[4] AS product,
    TRY_CAST(f[5] AS INT) AS quantity,
    TRY_CAST(f[6] AS DOUBLE) AS price,
    f[7] AS order_date,
    f[8] AS shipping_address,
    f[9] AS status
FROM checked_lines
WHERE reason IS NULL
