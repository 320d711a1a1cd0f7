WITH ${raw_accepted}
SELECT object_name, pos, match_id, f['utcDate'] AS utc_date
FROM parsed
WHERE (doc ->> 'utcDate') IS NOT NULL
