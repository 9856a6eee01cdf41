WITH l AS (
  SELECT DISTINCT table_name,
         CASE WHEN starts_with(path, 'file:///') THEN 'file:/' || substr(path, 9) ELSE path END AS path
  FROM live_files
),
s AS (
  SELECT DISTINCT CASE WHEN starts_with(path, 'file:///') THEN 'file:/' || substr(path, 9) ELSE path END AS path, size_bytes
  FROM storage_objects
),
f AS (SELECT l.table_name, s.size_bytes FROM l JOIN s ON l.path = s.path WHERE s.size_bytes < 134217728)
SELECT table_name, count(*) AS small_files, CAST(sum(size_bytes) AS BIGINT) AS small_bytes,
       CAST(greatest(1, ceil(sum(size_bytes) / 134217728)) AS BIGINT) AS planned_files
FROM f GROUP BY table_name HAVING count(*) >= 2
