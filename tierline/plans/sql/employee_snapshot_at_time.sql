-- The employee table as of the last version committed at or before 2025-04-01 00:00 UTC.
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC) AS rn
  FROM (SELECT DISTINCT * FROM employee_changes) WHERE _version <= (SELECT max(_version) FROM employee_changes WHERE _commit_ts <= TIMESTAMP '2025-04-01 00:00:00')
)
SELECT id, name, dept, salary, bonus FROM latest WHERE rn = 1 AND _change_type <> 'delete'
