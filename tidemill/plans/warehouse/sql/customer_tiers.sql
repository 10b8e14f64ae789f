-- uses: spend_per_person
SELECT
    if(spend >= 1000, 'High Value', if(spend >= 300, 'Medium Value', 'Low Value')) AS customer_tier,
    count(*) AS num_customers,
    (round(sum(spend) * 100 / count(spend)) / 100)::DECIMAL(18, 2) AS avg_spending,
    sum(spend)::DECIMAL(18, 2) AS tier_total_revenue
FROM spend_per_person
GROUP BY ALL
ORDER BY avg_spending DESC NULLS LAST
