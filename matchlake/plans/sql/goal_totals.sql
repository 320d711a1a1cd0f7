WITH ${stored_gold}
SELECT team_id, total_goals_scored, total_goals_conceded, goal_difference
FROM gold
