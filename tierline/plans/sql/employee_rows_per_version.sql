-- Snapshot size at every version from the first to the last, counted one snapshot at a time.
WITH c AS (SELECT DISTINCT id, _version, _commit_ts, _change_type FROM employee_changes),
v AS (SELECT range AS version FROM range((SELECT min(_version) FROM c), (SELECT max(_version) FROM c) + 1)),
latest AS (
  SELECT v.version, c.id, arg_max(c._change_type, c._version) AS t
  FROM v JOIN c ON c._version <= v.version GROUP BY v.version, c.id
),
counts AS (SELECT version, count(*) FILTER (WHERE t <> 'delete') AS n FROM latest GROUP BY version),
commits AS (SELECT _version AS version, min(_commit_ts) AS commit_ts FROM c GROUP BY _version)
SELECT v.version, commits.commit_ts, CAST(coalesce(counts.n, 0) AS BIGINT) AS rows
FROM v LEFT JOIN counts ON counts.version = v.version LEFT JOIN commits ON commits.version = v.version
