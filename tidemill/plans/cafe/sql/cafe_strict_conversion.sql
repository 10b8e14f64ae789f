SELECT column_name, raw_text, count(*) AS cell_count
FROM (
    UNPIVOT cafe_sales
    ON quantity, price_per_unit, total_spent, transaction_date
    INTO NAME column_name VALUE raw_text
)
WHERE raw_text NOT IN ('', 'ERROR', 'UNKNOWN')
    AND NOT if(
        column_name = 'transaction_date',
        regexp_full_match(raw_text, '\d{4}-\d\d-\d\d')
            AND coalesce(TRY_CAST(raw_text AS DATE) >= DATE '0001-01-01', false),
        regexp_full_match(raw_text, '[+-]?\d+(\.\d+)?')
    )
GROUP BY ALL
