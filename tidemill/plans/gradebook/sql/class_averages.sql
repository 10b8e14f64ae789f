-- uses: graded_students
SELECT
    class_name,
    count(*) AS students,
    count(average) AS graded_students,
    (round(sum(average) * 100 / count(average)) / 100)::DECIMAL(5, 2) AS class_average
FROM graded_students
GROUP BY ALL
