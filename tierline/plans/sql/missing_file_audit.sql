WITH l AS (
  SELECT DISTINCT table_name,
         CASE WHEN starts_with(path, 'file:///') THEN 'file:/' || substr(path, 9) ELSE path END AS path
  FROM live_files
),
s AS (
  SELECT CASE WHEN starts_with(path, 'file:///') THEN 'file:/' || substr(path, 9) ELSE path END AS path FROM storage_objects
)
SELECT table_name, path FROM l WHERE path NOT IN (SELECT path FROM s)
