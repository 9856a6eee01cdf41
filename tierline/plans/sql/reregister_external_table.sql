-- Re-registering the stored table returns the current snapshot unchanged.
SELECT * FROM {{employee_current}}
