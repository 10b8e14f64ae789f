-- Roster and grade lines with their trimmed CSV fields as "f", and what is wrong with their form.
SELECT
    *,
    [
        trim(if(starts_with(piece, '"'), regexp_replace(piece[2:], '"("?)', '\1', 'g'), piece), ' ')
        FOR piece IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
    ] AS f,
    regexp_extract_all(f[-1], '\d+')::DOUBLE[] AS numbers,
    CASE
        WHEN len(f) <> if(folder = 'rosters', 3, 2) THEN 'field_count'
        WHEN folder = 'grades'
            THEN if(regexp_full_match(f[2], '\d+') AND numbers[1] <= 100, NULL, 'bad_grade')
        WHEN f[1] = '' THEN 'missing_name'
        WHEN f[2] = '' THEN 'missing_id'
        WHEN NOT regexp_full_match(f[3], '\[ *(\d+ *(, *\d+ *)*)?\]') OR list_max(numbers) > 100
            THEN 'bad_grade_list'
    END AS fault
FROM landing_lines
WHERE folder IN ('rosters', 'grades') AND line_no <> 1
