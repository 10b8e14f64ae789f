-- uses: mixed_files_scan
SELECT
    source_format,
    source_type,
    record_id,
    customer_name,
    TRY_CAST(regexp_extract(age, '^[+-]?\d+$') AS INT) AS age,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(city, ' ')], ' ') AS city,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(product, ' ')], ' ')
        AS product,
    TRY_CAST(regexp_extract(quantity, '^[+-]?\d+$') AS INT) AS quantity,
    TRY_CAST(regexp_extract(price, '^[+-]?\d+(\.\d+)?$') AS DECIMAL(10, 2)) AS price,
    lower(status) AS status,
    event_time
FROM (
    SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN ('', 'N/A', 'None') THEN COLUMNS(*)::VARCHAR END
    FROM (
        SELECT *, file_format AS source_format, 'file' AS source_type, file_name AS record_id
        FROM mixed_files_scan
        UNION ALL BY NAME
        SELECT
            *,
            'database' AS source_format,
            'database' AS source_type,
            id AS record_id,
            order_status AS status,
            strftime(created_at, '%Y-%m-%d %H:%M:%S') AS event_time
        FROM sales_orders
    )
)
