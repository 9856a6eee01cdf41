-- The current employee table: the snapshot at the greatest version.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC) AS rn
  FROM (SELECT DISTINCT * FROM employee_changes) WHERE _version <= (SELECT max(_version) FROM employee_changes)
)
SELECT id, name, dept, salary, bonus FROM latest WHERE rn = 1 AND _change_type <> 'delete'
