SELECT * FROM {{employee_current}}
