WITH o AS {{orphan_file_audit}}
SELECT * FROM o WHERE modified_at < TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 168 HOUR
