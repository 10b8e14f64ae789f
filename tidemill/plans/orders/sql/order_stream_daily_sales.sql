-- uses: accepted_orders, order_feed_timestamps
SELECT
    order_time::DATE AS order_day,
    product,
    count(*) AS order_lines,
    sum(quantity)::BIGINT AS units,
    sum(price) AS revenue,
    count(*) FILTER (arrived_at::DATE > order_time::DATE) AS late_lines
FROM accepted_orders
JOIN order_feed_timestamps USING (line_id)
GROUP BY ALL
