-- uses: repaired_sales
SELECT original.*, missing_columns
FROM repaired_sales
WHERE len(missing_columns) > 0
