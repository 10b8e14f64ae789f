-- uses: graded_students
SELECT
    class_name,
    first(student_id ORDER BY average DESC, line_id) AS top_student_id,
    first(student_name ORDER BY average DESC, line_id) AS top_student_name,
    max(average) AS top_average,
    first(student_id ORDER BY average, line_id) AS lowest_student_id,
    first(student_name ORDER BY average, line_id) AS lowest_student_name,
    min(average) AS lowest_average
FROM graded_students
WHERE average IS NOT NULL
GROUP BY ALL
