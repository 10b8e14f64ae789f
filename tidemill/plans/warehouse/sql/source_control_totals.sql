-- Every cell of the eight source tables as text, summed up by column.
WITH cells AS (
    SELECT 'shop_orders' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_payments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_reviews', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_reviews)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shop_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sellers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM sellers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'category_translations', * FROM (SELECT COLUMNS(*)::VARCHAR FROM category_translations)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(cells.table_name) AS row_count,
    row_count - count(cell) AS null_count,
    count(DISTINCT if(data_type = 'DOUBLE' AND cell = '-0.0', '0.0', cell)) AS distinct_values,
    CASE data_type
        WHEN 'DOUBLE' THEN NULL
        WHEN 'VARCHAR' THEN coalesce(sum(strlen(cell)), 0)::DECIMAL(38, 2)
        ELSE coalesce(sum(try_cast(cell AS DECIMAL(28, 2))), 0)::DECIMAL(38, 2)
    END AS control_total
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN (
    'shop_orders', 'order_items', 'order_payments', 'order_reviews',
    'shop_customers', 'products', 'sellers', 'category_translations'
)
GROUP BY table_name, column_name, data_type
