SELECT row_number() OVER (ORDER BY customer_id) AS customer_sk, *
FROM shop_customers
