-- uses: well_formed_orders
SELECT line_id, reason, well_formed_orders.* EXCLUDE (line_id)
FROM checked_lines
LEFT JOIN well_formed_orders USING (line_id)
