-- Headcount, salary range and means per staff role.
SELECT role, count(DISTINCT person_id) AS headcount, min(salary) AS min_salary, max(salary) AS max_salary,
       avg(salary) AS avg_salary, avg(length_of_service) AS avg_service
FROM staff GROUP BY role
