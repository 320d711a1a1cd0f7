SELECT match_id, match_status, home_team_id, away_team_id, full_time_home, full_time_away
FROM stored_matches
WHERE match_status = 'FINISHED'
