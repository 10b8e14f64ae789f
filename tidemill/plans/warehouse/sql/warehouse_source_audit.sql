-- uses: dated_orders, dim_product
SELECT check_name, rows_checked, rows_failed
FROM (
    SELECT
        count(*) AS rows_checked,
        count(*) FILTER ((customer_id IN (SELECT customer_id FROM shop_customers)) IS NOT TRUE)
            AS order_unknown_customer,
        count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_items))
            AS order_without_items,
        count(*) FILTER (order_id NOT IN (SELECT order_id FROM order_payments))
            AS order_without_payments,
        count(*) FILTER (
            order_id IN (SELECT order_id FROM order_reviews GROUP BY ALL HAVING count(*) > 1)
        ) AS order_several_reviews,
        count(*) FILTER (order_purchase_timestamp IS NULL) AS order_bad_purchase_date
    FROM dated_orders
    UNION ALL BY NAME
    SELECT
        count(*) AS rows_checked,
        count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders)) AS item_unknown_order,
        count(*) FILTER ((product_id IN (SELECT product_id FROM products)) IS NOT TRUE)
            AS item_unknown_product,
        count(*) FILTER ((seller_id IN (SELECT seller_id FROM sellers)) IS NOT TRUE)
            AS item_unknown_seller
    FROM order_items
    UNION ALL BY NAME
    SELECT
        count(*) AS rows_checked,
        count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders))
            AS payment_unknown_order
    FROM order_payments
    UNION ALL BY NAME
    SELECT
        count(*) AS rows_checked,
        count(*) FILTER (order_id NOT IN (SELECT order_id FROM shop_orders))
            AS review_unknown_order
    FROM order_reviews
    UNION ALL BY NAME
    SELECT
        count(*) AS rows_checked,
        count(product_category_name) - count(product_category_name_english) AS product_untranslated
    FROM dim_product
)
UNPIVOT (rows_failed FOR check_name IN (COLUMNS(* EXCLUDE rows_checked)))
