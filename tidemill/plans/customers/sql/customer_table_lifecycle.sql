-- uses: staged_rows
SELECT unnest(['managed', 'external']) AS read_from, * EXCLUDE (load_date, file_kind)
FROM staged_rows
WHERE file_kind = 'initial'
