WITH ${raw_accepted}
SELECT * FROM stored_raw_matches
UNION ALL
SELECT * EXCLUDE (object_name, pos), TIMESTAMP '2026-06-01 02:00:00' FROM inserted
