WITH ${deliveries}
SELECT snapshot_ts, pos, match_id, referee_primary_id, referee_primary_name,
       referee_primary_nationality
FROM deliveries
