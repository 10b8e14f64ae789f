SELECT
    row_number() OVER (ORDER BY product_id) AS product_sk,
    product_id,
    product_category_name,
    product_category_name_english,
    TRY_CAST(trunc(nullif(product_name_lenght, 0)) AS INT) AS product_name_length,
    TRY_CAST(trunc(nullif(product_description_lenght, 0)) AS INT) AS product_description_length,
    TRY_CAST(trunc(nullif(product_photos_qty, 0)) AS INT) AS product_photos_qty,
    product_weight_g,
    product_length_cm,
    product_height_cm,
    product_width_cm
FROM products
LEFT JOIN category_translations USING (product_category_name)
