-- Headcount and payroll per department in the snapshot at version 29.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC) AS rn
  FROM (SELECT DISTINCT * FROM employee_changes) WHERE _version <= 29
),
snap AS (SELECT * FROM latest WHERE rn = 1 AND _change_type <> 'delete')
SELECT dept, count(*) AS headcount, sum(salary) AS total_salary, sum(salary) / count(*) AS avg_salary,
       sum(bonus) AS total_bonus
FROM snap GROUP BY dept
