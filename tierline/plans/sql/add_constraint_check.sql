-- Checking salary > 0 on the current table; added only when no row breaks it.
SELECT 'salary_positive' AS constraint_name, count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT coalesce(salary > 0, false)) AS violating_rows,
       count(*) FILTER (WHERE NOT coalesce(salary > 0, false)) = 0 AS added
FROM {{employee_current}}
