WITH ${replayed}
SELECT team_id, team_name, rank, points, matches_played, wins, losses, draws,
       total_goals_scored, total_goals_conceded, goal_difference
FROM gold
