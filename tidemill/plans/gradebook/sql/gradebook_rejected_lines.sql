-- uses: graded_students
SELECT *
FROM (
    SELECT
        line_id,
        rtrim(folder, 's') AS line_kind,
        file_name,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN folder = 'rosters' AND line_id NOT IN (SELECT line_id FROM graded_students)
                THEN 'repeated_id'
            WHEN folder = 'grades' AND f[1] NOT IN (SELECT student_id FROM graded_students)
                THEN 'unknown_student'
        END AS reason,
        line_text
    FROM school_lines
)
WHERE reason IS NOT NULL
