WITH ${raw_accepted}
SELECT * EXCLUDE (object_name, pos, raw_json) FROM inserted
