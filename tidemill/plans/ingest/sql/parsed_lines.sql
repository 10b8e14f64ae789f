-- Each line of a sales file with its records, as lists of seven texts, or null if unreadable.
-- JSON values are cut out of the line by pattern, since parsing would respell the numbers.
SELECT
    *,
    regexp_extract(file_name, '\.(csv|json|txt)$', 1) AS file_format,
    if(file_format = 'txt', string_split(line_text, '|'), [
        if(starts_with(piece, '"'), regexp_replace(piece[2:], '"("?)', '\1', 'g'), piece)
        FOR piece IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
    ]) AS fields,
    CASE
        WHEN file_format <> 'json' THEN if(len(fields) = 7, [fields], NULL)
        WHEN NOT json_valid(line_text) THEN NULL
        WHEN json_type(line_text) = 'ARRAY' AND json_type(line_text, '$[*]') <@ ['OBJECT'] THEN [
            [
                coalesce(
                    nullif(regexp_extract(element, '"' || key || '":\s*(-?\d[\d.eE+-]*)', 1), ''),
                    json_extract_string(element, key)
                )
                FOR key IN ['name', 'age', 'city', 'product', 'price', 'quantity', 'timestamp']
            ]
            FOR element IN regexp_extract_all(line_text, '\{(?:"(?:[^"\\]|\\.)*"|[^"}])*\}')
        ]
    END AS records
FROM landing_lines
WHERE folder = 'ingest' AND file_format <> '' AND NOT (file_format = 'csv' AND line_no = 1)
