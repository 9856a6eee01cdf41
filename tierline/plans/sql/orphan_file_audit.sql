WITH s AS (
  SELECT CASE WHEN starts_with(path, 'file:///') THEN 'file:/' || substr(path, 9) ELSE path END AS path, size_bytes, modified_at
  FROM storage_objects
),
d AS (
  SELECT * FROM s
  WHERE regexp_matches(path, '/part-[^/]*\.parquet$')
    AND NOT regexp_matches(regexp_replace(path, '^[A-Za-z][A-Za-z0-9+.-]*:/+', ''), '(^|/)[_.][^/]*/')
),
l AS (
  SELECT CASE WHEN starts_with(path, 'file:///') THEN 'file:/' || substr(path, 9) ELSE path END AS path FROM live_files
)
SELECT path, regexp_extract(path, '/retail\.db/([^/]+)/', 1) AS table_name, size_bytes, modified_at
FROM d WHERE path NOT IN (SELECT path FROM l)
