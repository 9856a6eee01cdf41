-- A clone holds exactly the snapshot at version 40.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC) AS rn
  FROM (SELECT DISTINCT * FROM employee_changes) WHERE _version <= 40
)
SELECT id, name, dept, salary, bonus FROM latest WHERE rn = 1 AND _change_type <> 'delete'
