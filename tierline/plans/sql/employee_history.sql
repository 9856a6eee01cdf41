-- Per version: commit time, operation and distinct inserted, updated and deleted rows.
WITH c AS (SELECT DISTINCT id, _version, _commit_ts, _operation, _change_type FROM employee_changes)
SELECT _version AS version, min(_commit_ts) AS commit_ts, min(_operation) AS operation,
       count(*) FILTER (WHERE _change_type = 'insert') AS inserted,
       count(*) FILTER (WHERE _change_type = 'update') AS updated,
       count(*) FILTER (WHERE _change_type = 'delete') AS deleted
FROM c GROUP BY _version
