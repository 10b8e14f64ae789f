-- uses: kept_sales
SELECT
    season,
    item,
    count(*) AS transactions,
    count(*) FILTER (was_repaired) AS repaired_transactions,
    sum(quantity) AS units,
    sum(total_spent) AS revenue
FROM kept_sales
GROUP BY ALL
