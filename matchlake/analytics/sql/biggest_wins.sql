WITH ${stored_results}
SELECT competition_id, season_id,
       row_number() OVER (PARTITION BY competition_id, season_id
                          ORDER BY conceded - scored, scored DESC, match_date, match_id)::INT AS place,
       match_id, team_id AS winner_id, team_name AS winner_name, opponent_id AS loser_id,
       scored::INT AS winner_goals, conceded::INT AS loser_goals
FROM season_sides LEFT JOIN stored_teams USING (team_id)
WHERE outcome = 'W'
QUALIFY place <= 3
