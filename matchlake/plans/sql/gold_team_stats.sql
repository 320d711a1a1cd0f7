WITH ${stored_gold}
SELECT team_id, team_name, matches_played, wins, losses, draws, total_goals_scored,
       total_goals_conceded, goal_difference, avg_goals_scored, avg_goals_conceded, last_updated
FROM gold
