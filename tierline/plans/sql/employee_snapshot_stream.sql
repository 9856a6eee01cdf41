-- Applying the whole change stream leaves the current employee table.
SELECT * FROM {{employee_current}}
