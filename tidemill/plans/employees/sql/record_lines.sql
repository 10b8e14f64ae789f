-- The lines of the employee file but for blanks and headers, with their fields as "f".
SELECT line_id, line_text, string_split(line_text, ',') AS f
FROM landing_lines
WHERE folder = 'employees'
QUALIFY line_text <> first(line_text) OVER (ORDER BY line_id)
    AND NOT regexp_full_match(line_text, '[\s\pZ]*')
