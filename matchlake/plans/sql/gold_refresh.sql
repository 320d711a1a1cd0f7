SELECT 'competition_matches' AS metric, competition_id, count(*) AS n
FROM stored_matches
GROUP BY competition_id
UNION ALL
SELECT unnest(['silver_teams', 'gold_team_stats', 'gold_league_standings']), NULL, count(*)
FROM stored_teams
UNION ALL
SELECT 'finished_matches', NULL, count(*) FROM stored_matches WHERE match_status = 'FINISHED'
