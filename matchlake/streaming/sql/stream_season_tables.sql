WITH ${deliveries},
${updated_matches},
${results}
SELECT competition_id, season_id, team_id, count(*) AS played, sum(earned)::BIGINT AS points,
       sum(scored - conceded)::BIGINT AS goal_difference,
       row_number() OVER (PARTITION BY competition_id, season_id
                          ORDER BY points DESC, goal_difference DESC, team_id)::INT AS rank
FROM season_sides
GROUP BY competition_id, season_id, team_id
