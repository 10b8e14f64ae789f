-- uses: graded_students
SELECT class_name, letter, count(student_id) AS students
FROM (SELECT DISTINCT class_name, unnest(['A', 'B', 'C', 'D', 'F']) AS letter FROM graded_students)
LEFT JOIN graded_students USING (class_name, letter)
GROUP BY ALL
