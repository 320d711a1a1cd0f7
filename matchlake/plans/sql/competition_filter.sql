WITH ${deliveries}
SELECT snapshot_ts, pos, match_id, competition_id, competition_code FROM deliveries WHERE tracked
