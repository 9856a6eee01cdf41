-- Engineering rows of the current table with salary x 1.10, as the next version's update rows.
SELECT id, name, dept, salary * CAST(1.10 AS DOUBLE) AS salary, bonus,
       (SELECT max(_version) FROM employee_changes) + 1 AS _version, 'UPDATE' AS _operation, 'update' AS _change_type
FROM {{employee_current}} WHERE dept = 'Engineering'
