WITH ${stored_results},
lines AS (
    SELECT competition_id, season_id, team_id, sum(earned)::BIGINT AS points,
           sum(scored - conceded)::BIGINT AS goal_difference,
           list(team_id) OVER (PARTITION BY competition_id, season_id, points) AS tied
    FROM season_sides
    GROUP BY competition_id, season_id, team_id)
SELECT competition_id, season_id, team_id, points, goal_difference, len(tied) AS tied_teams,
       sum(if(opponent_id IN tied, earned, 0))::BIGINT AS mini_points,
       sum(if(opponent_id IN tied, scored - conceded, 0))::BIGINT AS mini_difference,
       row_number() OVER (PARTITION BY competition_id, season_id
                          ORDER BY points DESC, mini_points DESC, mini_difference DESC,
                                   goal_difference DESC, team_id)::INT AS rank
FROM lines JOIN season_sides USING (competition_id, season_id, team_id)
GROUP BY competition_id, season_id, team_id, points, goal_difference, tied
