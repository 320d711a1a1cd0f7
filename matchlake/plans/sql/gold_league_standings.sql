WITH ${stored_gold}
SELECT competition_id, team_id, team_name, rank, points, goal_difference, matches_played, last_updated
FROM gold
