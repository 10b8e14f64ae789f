-- uses: graded_students
SELECT
    class_name,
    (row_number() OVER (PARTITION BY class_name ORDER BY average DESC, line_id))::INT AS class_rank,
    student_id,
    student_name,
    average
FROM graded_students
WHERE average IS NOT NULL
