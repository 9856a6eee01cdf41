-- The employee table as of version 29: newest change per id up to it, deletes removed.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC) AS rn
  FROM (SELECT DISTINCT * FROM employee_changes) WHERE _version <= 29
)
SELECT id, name, dept, salary, bonus FROM latest WHERE rn = 1 AND _change_type <> 'delete'
