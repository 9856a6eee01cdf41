-- Ids in both snapshots (versions 43 and 44) whose salary differs.
WITH c AS (SELECT DISTINCT * FROM employee_changes),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC) AS rn FROM c WHERE _version <= 43)
      WHERE rn = 1 AND _change_type <> 'delete'),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC) AS rn FROM c WHERE _version <= 44)
      WHERE rn = 1 AND _change_type <> 'delete')
SELECT n.id, n.name, n.dept, o.salary AS salary_before, n.salary AS salary_now
FROM o JOIN n ON o.id = n.id WHERE o.salary <> n.salary
