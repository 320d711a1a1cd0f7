-- Follows a table "matches". What each finished match adds to each distinct team in it.
counted AS (
    SELECT *, if(team_id = home_team_id, home, away) AS scored,
           if(team_id = home_team_id, away, home) AS conceded,
           coalesce(team_id = home_team_id AND home > away
                    OR team_id = away_team_id AND away > home, false) AS won,
           coalesce(team_id = home_team_id AND home < away
                    OR team_id = away_team_id AND away < home, false) AS lost,
           CASE WHEN won THEN 3 WHEN home = away THEN 1 ELSE 0 END AS earned
    FROM (SELECT *, unnest(list_distinct([home_team_id, away_team_id])) AS team_id,
                 coalesce(full_time_home, 0) AS home, coalesce(full_time_away, 0) AS away
          FROM matches
          WHERE match_status = 'FINISHED'))
