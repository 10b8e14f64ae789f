-- uses: order_stream_quarantine
SELECT
    file_name,
    min(arrived_at) AS first_arrived_at,
    count(*) FILTER (landing_lines.line_no > 1) AS data_lines,
    count(*) FILTER (stage = 'schema') AS schema_rejects,
    count(*) FILTER (stage = 'rules') AS rule_rejects,
    data_lines - schema_rejects - rule_rejects AS accepted
FROM landing_lines
LEFT JOIN order_stream_quarantine USING (line_id)
WHERE folder = 'order_feed' AND ends_with(file_name, '.csv')
GROUP BY file_name
