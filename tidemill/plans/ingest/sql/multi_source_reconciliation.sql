-- uses: mixed_files_unreadable, cleaned_sales
SELECT
    name AS source_format,
    (SELECT count(*) FROM mixed_files_unreadable WHERE file_format = name) AS unreadable_lines,
    records_read,
    records_read - complete AS dropped_incomplete,
    complete - records_stored AS dropped_repeats,
    records_stored
FROM (
    SELECT
        name,
        count(source_format) AS records_read,
        count(*) FILTER (customer_name || price || quantity IS NOT NULL) AS complete,
        count(DISTINCT cleaned_sales) FILTER (customer_name || price || quantity IS NOT NULL)
            AS records_stored
    FROM (VALUES ('csv'), ('json'), ('txt'), ('database')) AS formats (name)
    LEFT JOIN cleaned_sales ON source_format = name
    GROUP BY name
)
