-- Per id, the row of the last applied batch holding it, else its current row.
WITH b AS (
  SELECT *, CASE WHEN regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS pid
  FROM employee_batches
),
ok AS (
  SELECT batch_id FROM b GROUP BY batch_id
  HAVING count(*) FILTER (WHERE pid IS NULL) = 0 AND count(*) FILTER (WHERE NOT coalesce(salary > 0, false)) = 0
     AND count(*) = count(DISTINCT pid)
),
applied AS (
  SELECT *, row_number() OVER (PARTITION BY pid ORDER BY batch_ts DESC, batch_id DESC) AS rn
  FROM b WHERE batch_id IN (SELECT batch_id FROM ok)
),
last AS (SELECT pid AS id, name, dept, salary, bonus FROM applied WHERE rn = 1),
cur AS (SELECT * FROM {{employee_current}})
SELECT * FROM last
UNION ALL
SELECT * FROM cur WHERE id NOT IN (SELECT id FROM last)
