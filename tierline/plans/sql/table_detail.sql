WITH l AS (
  SELECT DISTINCT table_name,
         CASE WHEN starts_with(path, 'file:///') THEN 'file:/' || substr(path, 9) ELSE path END AS path
  FROM live_files
),
s AS (
  SELECT DISTINCT CASE WHEN starts_with(path, 'file:///') THEN 'file:/' || substr(path, 9) ELSE path END AS path, size_bytes
  FROM storage_objects
)
SELECT l.table_name, 'parquet' AS format, 'file:/lake/warehouse/retail.db/' || l.table_name AS location,
       count(*) AS num_files, CAST(coalesce(sum(s.size_bytes), 0) AS BIGINT) AS size_bytes,
       count(*) FILTER (WHERE s.path IS NULL) AS missing_files
FROM l LEFT JOIN s ON l.path = s.path
GROUP BY l.table_name
