WITH ${deliveries}
SELECT snapshot_ts, pos, match_id, competition_id, season_id, matchday, stage, area_id, area_name,
       match_status, winner, duration, full_time_home, full_time_away, half_time_home,
       half_time_away, extra_time_home, extra_time_away, penalties_home, penalties_away,
       home_team_id, away_team_id, referee_primary_id, referee_primary_name,
       referee_primary_nationality
FROM deliveries
WHERE tracked
