SELECT
    customer_id,
    CASE WHEN u.n IS NULL THEN 'untouched' WHEN i.n IS NULL THEN 'new' ELSE 'matched' END
        AS match_status,
    coalesce(i.n, 0) AS initial_rows,
    coalesce(u.n, 0) AS update_rows
FROM (
    SELECT customer_id, count(*) AS n
    FROM customer_extracts
    WHERE file_kind = 'initial'
    GROUP BY ALL
) AS i
FULL JOIN (
    SELECT customer_id, count(*) AS n
    FROM customer_extracts
    WHERE file_kind = 'update'
    GROUP BY ALL
) AS u USING (customer_id)
WHERE customer_id <> ''
