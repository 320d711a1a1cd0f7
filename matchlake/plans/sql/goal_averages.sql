WITH ${stored_gold}
SELECT team_id, avg_goals_scored, avg_goals_conceded
FROM gold
