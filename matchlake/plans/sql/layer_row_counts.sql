SELECT unnest(['silver_teams', 'gold_team_stats', 'gold_league_standings']) AS metric, count(*) AS n
FROM stored_teams
UNION ALL
SELECT 'finished_matches', count(*) FROM stored_matches WHERE match_status = 'FINISHED'
