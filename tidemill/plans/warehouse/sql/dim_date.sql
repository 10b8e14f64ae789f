-- uses: source_dates
SELECT
    strftime(day, '%Y%m%d')::INT AS date_sk,
    strftime(day, '%Y-%m-%d') AS full_date,
    isodow(day)::INT AS day_of_week,
    dayname(day) AS day_name,
    day(day)::INT AS day_of_month,
    week(day)::INT AS week_of_year,
    month(day)::INT AS month,
    monthname(day) AS month_name,
    quarter(day)::INT AS quarter,
    year(day)::INT AS year,
    (isodow(day) > 5)::INT AS is_weekend
FROM (
    SELECT unnest(generate_series(
        date_trunc('month', min(day)),
        date_trunc('month', max(day)) + INTERVAL 1 MONTH,
        INTERVAL 1 DAY
    )) AS day
    FROM source_dates
)
UNION ALL
SELECT -1, 'N/A', 0, 'N/A', 0, 0, 0, 'N/A', 0, 0, 0
