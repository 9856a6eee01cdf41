-- The current employee table: rebuilding it with the bonus column added part-way
-- through its history ends at the same rows as the change log's latest snapshot.
SELECT * FROM {{employee_current}}
