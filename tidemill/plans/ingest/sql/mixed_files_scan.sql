-- uses: parsed_lines
SELECT
    line_id,
    element_no::INT AS element_no,
    file_name,
    file_format,
    nullif(record[1], '') AS customer_name,
    nullif(record[2], '') AS age,
    nullif(record[3], '') AS city,
    nullif(record[4], '') AS product,
    nullif(record[5], '') AS price,
    nullif(record[6], '') AS quantity,
    nullif(record[7], '') AS event_time
FROM (
    SELECT
        line_id,
        file_name,
        file_format,
        unnest(records) AS record,
        generate_subscripts(records, 1) AS element_no
    FROM parsed_lines
)
