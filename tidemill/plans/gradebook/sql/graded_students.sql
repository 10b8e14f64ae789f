-- uses: school_lines
SELECT
    student_id,
    class_name,
    student_name,
    (saved || coalesce(added, []))::INT[] AS grades,
    (round(list_sum(grades) * 100 / len(grades)) / 100)::DECIMAL(5, 2) AS average,
    ['F', 'F', 'F', 'F', 'F', 'F', 'D', 'C', 'B', 'A', 'A'][floor(average / 10)::INT + 1] AS letter,
    line_id
FROM (
    SELECT
        f[2] AS student_id,
        file_name AS class_name,
        f[1] AS student_name,
        numbers AS saved,
        line_id
    FROM school_lines
    WHERE folder = 'rosters' AND fault IS NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY student_id)
)
LEFT JOIN (
    SELECT f[1] AS student_id, list(numbers[1] ORDER BY line_id) AS added
    FROM school_lines
    WHERE folder = 'grades' AND fault IS NULL
    GROUP BY ALL
) USING (student_id)
