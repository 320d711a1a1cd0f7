SELECT *, CASE WHEN [a_home, b_home] IN ([0, 1], [1, 0]) THEN 'MISSING'
               WHEN least(a_home, b_home) > 0 THEN 'REPEATED' ELSE 'BOTH' END AS problem
FROM (SELECT competition_id, season_id, team_a, team_b,
             count(*) FILTER (home_team_id = team_a) AS a_home,
             count(*) FILTER (home_team_id = team_b) AS b_home
      FROM (SELECT *, least(home_team_id, away_team_id) AS team_a,
                   greatest(home_team_id, away_team_id) AS team_b
            FROM stored_matches)
      WHERE stage = 'REGULAR_SEASON' AND competition_id IS NOT NULL AND season_id IS NOT NULL
        AND home_team_id <> away_team_id
      GROUP BY ALL)
WHERE [a_home, b_home] <> [1, 1]
