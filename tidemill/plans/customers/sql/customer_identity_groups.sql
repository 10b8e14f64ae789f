WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email' AS kind, lower(email) AS contact
    FROM customer_extracts
    WHERE customer_id <> '' AND email <> ''
    UNION
    SELECT customer_id, 'phone', regexp_replace(phone_number, '\D', '', 'g') AS digits
    FROM customer_extracts
    WHERE customer_id <> '' AND len(digits) >= 7 AND trim(digits, '0') <> ''
),
links AS (
    SELECT DISTINCT a.customer_id AS reached, b.customer_id AS neighbour
    FROM contacts AS a
    JOIN contacts AS b USING (kind, contact)
),
reach AS (
    SELECT customer_id, customer_id AS reached FROM customer_extracts WHERE customer_id <> ''
    UNION
    SELECT customer_id, neighbour FROM reach JOIN links USING (reached)
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY customer_id
