-- uses: cleaned_sales
SELECT DISTINCT
    * EXCLUDE (source_format),
    (price::DECIMAL(20, 2) * quantity)::DECIMAL(20, 2) AS total_amount
FROM cleaned_sales
WHERE customer_name IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
