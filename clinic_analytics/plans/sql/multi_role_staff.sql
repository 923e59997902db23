-- People holding two or more distinct staff roles.
SELECT person_id, list_sort(list(DISTINCT role)) AS roles, CAST(sum(salary) AS BIGINT) AS total_salary
FROM staff WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(DISTINCT role) >= 2
