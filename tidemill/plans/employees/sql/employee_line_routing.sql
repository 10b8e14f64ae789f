-- uses: record_lines
SELECT
    line_id,
    line_text,
    len(f)::INT AS field_count,
    is_valid,
    TRY_CAST(bare[1] AS BIGINT) AS emp_id,
    kept[2] AS employee_name,
    kept[3] AS department,
    kept[4] AS job_title,
    TRY_CAST(bare[5] AS DOUBLE) AS salary,
    kept[6] AS work_location,
    kept[7] AS hire_date,
    TRY_CAST(bare[8] AS DOUBLE) AS performance_rating,
    TRY_CAST(bare[9] AS INT) AS years_exp
FROM (
    SELECT
        *,
        [regexp_replace(field, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FOR field IN f] AS trimmed,
        len(f) = 9
            AND regexp_full_match(trimmed[1], '[+-]?\d+')
            AND regexp_full_match(trimmed[5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND regexp_full_match(trimmed[8], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND regexp_full_match(trimmed[9], '[+-]?\d+') AS is_valid,
        if(is_valid, f, NULL) AS kept,
        if(is_valid, trimmed, NULL) AS bare
    FROM record_lines
)
