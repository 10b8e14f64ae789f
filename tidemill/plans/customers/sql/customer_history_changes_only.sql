-- uses: initial_versions, changing_updates
SELECT i.* REPLACE (
    coalesce(ended, end_date) AS end_date,
    if(ended IS NULL, is_current, '0') AS is_current
)
FROM initial_versions AS i
LEFT JOIN (SELECT customer_id, min(start_date) AS ended FROM changing_updates GROUP BY ALL) AS u
    ON u.customer_id = i.customer_id AND is_current = '1'
UNION ALL
SELECT
    *,
    lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS end_date,
    if(end_date IS NULL, '1', '0')
FROM changing_updates
