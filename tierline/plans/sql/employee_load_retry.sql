-- The rows and the version of the table before, after and, if a bad id broke the load, after the retry.
WITH b AS (
  SELECT CASE WHEN regexp_full_match(trim(id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS pid
  FROM employee_batches
),
t AS (
  SELECT (SELECT count(*) FROM {{employee_current}}) AS n, (SELECT max(_version) FROM employee_changes) AS v,
         (SELECT count(*) FROM b WHERE pid IS NULL) AS bad, (SELECT count(*) FROM b WHERE pid IS NOT NULL) AS good
)
SELECT 'before' AS stage, CAST(NULL AS BOOLEAN) AS succeeded, n AS table_rows, v AS table_version FROM t
UNION ALL
SELECT 'first_write', bad = 0, CASE WHEN bad = 0 THEN n + good ELSE n END, CASE WHEN bad = 0 AND good > 0 THEN v + 1 ELSE v END FROM t
UNION ALL
SELECT 'retry', true, n + good, CASE WHEN good > 0 THEN v + 1 ELSE v END FROM t WHERE bad > 0
