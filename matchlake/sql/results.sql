-- Follows a table "matches". "results": finished matches of two teams. "sides": each from both sides.
results AS (
    SELECT *, coalesce(full_time_home, 0)::BIGINT AS home, coalesce(full_time_away, 0)::BIGINT AS away
    FROM matches
    WHERE match_status = 'FINISHED' AND home_team_id <> away_team_id),
sides AS (
    SELECT *, CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1 ELSE 0 END AS earned,
           CASE earned WHEN 3 THEN 'W' WHEN 1 THEN 'D' ELSE 'L' END AS outcome
    FROM (SELECT *, true AS is_home, home_team_id AS team_id, away_team_id AS opponent_id,
                 home AS scored, away AS conceded
          FROM results
          UNION ALL
          SELECT *, false, away_team_id, home_team_id, away, home FROM results)),
season_sides AS (SELECT * FROM sides WHERE competition_id IS NOT NULL AND season_id IS NOT NULL)
