-- uses: graded_students
SELECT * EXCLUDE (line_id)
FROM graded_students
