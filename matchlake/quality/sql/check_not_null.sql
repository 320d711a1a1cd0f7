WITH ${deliveries}
SELECT snapshot_ts, pos, 'match_id' AS column_name, match_id FROM docs WHERE match_id IS NULL
UNION ALL
SELECT snapshot_ts, pos, 'match_date', match_id FROM docs WHERE coalesce(utc_date, '') = ''
UNION ALL
SELECT snapshot_ts, pos, 'home_team_name', match_id FROM docs
WHERE home_team_id <> 0 AND home_team.name IS NULL
UNION ALL
SELECT snapshot_ts, pos, 'away_team_name', match_id FROM docs
WHERE away_team_id <> 0 AND away_team.name IS NULL
