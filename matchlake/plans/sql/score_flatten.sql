WITH ${deliveries}
SELECT snapshot_ts, pos, match_id, winner, duration, full_time_home, full_time_away, half_time_home,
       half_time_away, extra_time_home, extra_time_away, penalties_home, penalties_away
FROM deliveries
