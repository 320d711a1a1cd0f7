WITH ${raw_accepted}
SELECT id, match_id, object_name, pos FROM inserted
