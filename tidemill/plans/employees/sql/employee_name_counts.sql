-- uses: record_lines
SELECT f[2] AS employee_name, count(*) AS occurrences
FROM record_lines
WHERE len(f) > 1
GROUP BY ALL
