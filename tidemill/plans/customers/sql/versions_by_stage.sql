-- uses: customer_history_merge
SELECT 'before' AS stage, * FROM initial_versions
UNION ALL
SELECT 'after', * FROM customer_history_merge
