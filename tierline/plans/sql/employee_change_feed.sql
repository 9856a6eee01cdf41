-- Changes of versions 20..32: inserts, deletes, and update pre- and post-images.
WITH c AS (SELECT DISTINCT * FROM employee_changes),
f AS (SELECT * FROM c WHERE _version BETWEEN 20 AND 32),
prev AS (
  SELECT f.id, f._version, max(c._version) AS pv
  FROM f JOIN c ON c.id = f.id AND c._version < f._version
  WHERE f._change_type = 'update' GROUP BY f.id, f._version
)
SELECT id, _version, _commit_ts, _change_type, name, dept, salary, bonus
FROM f WHERE _change_type IN ('insert', 'delete')
UNION ALL
SELECT f.id, f._version, f._commit_ts, 'update_preimage',
       CASE WHEN p._change_type <> 'delete' THEN p.name END,
       CASE WHEN p._change_type <> 'delete' THEN p.dept END,
       CASE WHEN p._change_type <> 'delete' THEN p.salary END,
       CASE WHEN p._change_type <> 'delete' THEN p.bonus END
FROM f LEFT JOIN prev ON prev.id = f.id AND prev._version = f._version
LEFT JOIN c p ON p.id = f.id AND p._version = prev.pv
WHERE f._change_type = 'update'
UNION ALL
SELECT id, _version, _commit_ts, 'update_postimage', name, dept, salary, bonus
FROM f WHERE _change_type = 'update'
