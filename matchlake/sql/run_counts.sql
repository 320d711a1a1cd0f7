-- Follows a table "snapshots". What a run that loads them into the stored tables counts.
${loaded_silver}
SELECT 'competition_matches' AS metric, competition_id, count(*) AS n
FROM matches
GROUP BY competition_id
UNION ALL
SELECT unnest(['silver_teams', 'gold_team_stats', 'gold_league_standings']), NULL, count(*)
FROM teams
UNION ALL
SELECT 'finished_matches', NULL, count(*) FROM matches WHERE match_status = 'FINISHED'
