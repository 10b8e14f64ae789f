-- uses: employee_line_routing
SELECT department, count(*) AS employee_count, avg(salary) AS avg_salary
FROM employee_line_routing
WHERE is_valid
GROUP BY ALL
