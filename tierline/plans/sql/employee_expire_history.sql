-- History from the 30-day horizon on: the horizon snapshot as inserts, then every later change.
WITH c AS (SELECT DISTINCT * FROM employee_changes),
h AS (SELECT max(_version) AS h FROM c WHERE _commit_ts <= (SELECT max(_commit_ts) FROM c) - INTERVAL 30 DAY),
hc AS (SELECT min(_commit_ts) AS ts, min(_operation) AS op FROM c WHERE _version = (SELECT h FROM h)),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC) AS rn
  FROM c WHERE _version <= (SELECT h FROM h)
)
SELECT id, name, dept, salary, bonus, (SELECT h FROM h) AS _version, (SELECT ts FROM hc) AS _commit_ts,
       (SELECT op FROM hc) AS _operation, 'insert' AS _change_type
FROM latest WHERE rn = 1 AND _change_type <> 'delete'
UNION ALL
SELECT id, name, dept, salary, bonus, _version, _commit_ts, _operation, _change_type
FROM c WHERE _version > coalesce((SELECT h FROM h), -9223372036854775808)
