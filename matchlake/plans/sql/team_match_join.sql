WITH matches AS (SELECT * FROM stored_matches),
${counted}
SELECT team_id, team_name, match_id, match_date,
       CASE WHEN match_id IS NOT NULL THEN team_id IS NOT DISTINCT FROM home_team_id END AS is_home,
       if(is_home, away_team_id, home_team_id) AS opponent_id,
       scored AS goals_for, conceded AS goals_against
FROM stored_teams LEFT JOIN counted USING (team_id)
