SELECT row_number() OVER (ORDER BY seller_id) AS seller_sk, *
FROM sellers
