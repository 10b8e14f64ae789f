-- uses: multi_source_ingest
SELECT
    CASE WHEN event_time IN (
        strftime(parsed, '%Y-%m-%d %H:%M:%S'),
        strftime(parsed, '%d/%m/%Y'),
        strftime(parsed, '%m-%d-%Y %H:%M')
    ) THEN parsed::DATE END AS sale_day,
    city,
    product,
    count(*) FILTER (source_type = 'file') AS file_records,
    count(*) FILTER (source_type = 'database') AS database_records,
    sum(quantity)::BIGINT AS units,
    sum(total_amount)::DECIMAL(30, 2) AS revenue
FROM (
    SELECT
        *,
        try_strptime(event_time, ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y', '%m-%d-%Y %H:%M']) AS parsed
    FROM multi_source_ingest
)
GROUP BY ALL
