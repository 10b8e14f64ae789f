-- uses: order_feed_rule_check
SELECT well_formed_orders.*, file_name, arrived_at, line_text
FROM well_formed_orders
JOIN order_feed_rule_check USING (line_id)
JOIN checked_lines USING (line_id)
WHERE passed
