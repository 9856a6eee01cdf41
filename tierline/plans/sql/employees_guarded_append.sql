-- The current table plus every row of each accepted batch, ids as numbers.
WITH b AS (
  SELECT *, CASE WHEN regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS pid
  FROM employee_batches
),
ok AS (
  SELECT batch_id FROM b GROUP BY batch_id
  HAVING count(*) FILTER (WHERE pid IS NULL) = 0 AND count(*) FILTER (WHERE NOT coalesce(salary > 0, false)) = 0
)
SELECT * FROM {{employee_current}}
UNION ALL
SELECT pid AS id, name, dept, salary, bonus FROM b WHERE batch_id IN (SELECT batch_id FROM ok)
