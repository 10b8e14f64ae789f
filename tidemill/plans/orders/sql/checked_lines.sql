-- The data lines of the feed with their CSV fields as "f", and why they do not fit the schema.
SELECT
    *,
    [
        if(starts_with(piece, '"'), regexp_replace(piece[2:], '"("?)', '\1', 'g'), piece)
        FOR piece IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
    ] AS f,
    CASE
        WHEN len(f) <> 9 THEN 'field_count'
        WHEN list_contains(f, '') THEN 'missing_field'
        WHEN NOT regexp_full_match(f[1], '[+-]?\d+') OR TRY_CAST(f[1] AS BIGINT) IS NULL
            OR NOT regexp_full_match(f[5], '[+-]?\d+') OR TRY_CAST(f[5] AS INT) IS NULL
            OR NOT regexp_full_match(f[6], '[+-]?\d+(\.\d+)?') THEN 'bad_number'
    END AS reason
FROM landing_lines
WHERE folder = 'order_feed' AND ends_with(file_name, '.csv') AND line_no > 1
