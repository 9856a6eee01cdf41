-- Per arriving batch: rows, and whether every id is a valid 64-bit integer and every salary positive.
WITH b AS (
  SELECT *, CASE WHEN regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS pid
  FROM employee_batches
),
v AS (
  SELECT batch_id, min(batch_ts) AS batch_ts, count(*) AS rows,
         count(*) FILTER (WHERE pid IS NULL) AS bad_id,
         count(*) FILTER (WHERE NOT coalesce(salary > 0, false)) AS bad_salary
  FROM b GROUP BY batch_id
)
SELECT batch_id, batch_ts, rows, bad_id = 0 AND bad_salary = 0 AS accepted,
       CASE WHEN bad_id > 0 THEN 'invalid_id' WHEN bad_salary > 0 THEN 'salary_not_positive' END AS reason
FROM v
