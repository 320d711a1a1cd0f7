WITH ${raw_accepted}
SELECT object_name, pos, match_id, match_date, match_status FROM inserted
