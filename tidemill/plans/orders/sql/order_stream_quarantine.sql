-- uses: order_feed_rule_check
SELECT
    line_id,
    file_name AS original_filename,
    line_no,
    strftime(arrived_at, '%Y-%m-%d %H:%M:%S') AS ingestion_time,
    if(reason IS NULL, 'rules', 'schema') AS stage,
    coalesce(failed_rules, [reason]) AS reasons,
    line_text
FROM checked_lines
LEFT JOIN order_feed_rule_check USING (line_id)
WHERE passed IS NOT TRUE
