-- uses: staged_rows
SELECT
    * EXCLUDE (load_date, file_kind, start_date, end_date, is_current),
    try_strptime(
        regexp_extract(COLUMNS('^(start|end)_date$'), '^(\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d)$'),
        ['%m/%d/%Y', '%Y-%m-%d']
    )::DATE,
    is_current
FROM staged_rows
WHERE file_kind = 'initial'
