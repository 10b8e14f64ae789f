-- uses: live_orders, dim_date
SELECT
    year,
    quarter,
    revenue::DECIMAL(18, 2) AS revenue,
    round((revenue - base) * 100000 / nullif(base * 100, 0)) / 10 AS growth_pct
FROM (
    SELECT year, quarter, sum(paid) AS revenue, lag(revenue) OVER (ORDER BY year, quarter) AS base
    FROM live_orders
    JOIN dim_date ON date_sk = purchase_date_sk
    GROUP BY year, quarter
)
ORDER BY year, quarter
