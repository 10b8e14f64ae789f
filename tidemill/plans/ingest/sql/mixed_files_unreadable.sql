-- uses: parsed_lines
SELECT line_id, file_name, file_format, line_no, line_text
FROM parsed_lines
WHERE records IS NULL
