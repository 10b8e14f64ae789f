-- uses: initial_versions, counting_updates
-- The counting updates, but for those that repeat the sole current row.
SELECT *
FROM counting_updates AS u
QUALIFY [customer_name, email, phone_number, address, join_date] IS DISTINCT FROM coalesce(
    lag([customer_name, email, phone_number, address, join_date])
        OVER (PARTITION BY customer_id ORDER BY start_date),
    (
        SELECT first([i.customer_name, i.email, i.phone_number, i.address, i.join_date])
        FROM initial_versions AS i
        WHERE i.customer_id = u.customer_id AND i.is_current = '1'
        HAVING count(*) = 1
    )
)
