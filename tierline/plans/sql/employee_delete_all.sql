-- Every current row as a delete of the next version, carrying its values.
SELECT id, name, dept, salary, bonus,
       (SELECT max(_version) FROM employee_changes) + 1 AS _version, 'DELETE' AS _operation, 'delete' AS _change_type
FROM {{employee_current}}
