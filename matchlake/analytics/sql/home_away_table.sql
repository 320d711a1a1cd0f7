WITH ${stored_results}
SELECT competition_id, season_id, team_id,
       count(*) FILTER (is_home) AS home_played, sum(if(is_home, earned, 0))::BIGINT AS home_points,
       sum(if(is_home, scored, 0))::BIGINT AS home_scored,
       sum(if(is_home, conceded, 0))::BIGINT AS home_conceded,
       count(*) FILTER (NOT is_home) AS away_played, sum(if(is_home, 0, earned))::BIGINT AS away_points,
       sum(if(is_home, 0, scored))::BIGINT AS away_scored,
       sum(if(is_home, 0, conceded))::BIGINT AS away_conceded,
       row_number() OVER (season ORDER BY home_points DESC, home_conceded - home_scored, team_id)::INT
           AS home_rank,
       row_number() OVER (season ORDER BY away_points DESC, away_conceded - away_scored, team_id)::INT
           AS away_rank
FROM season_sides
GROUP BY competition_id, season_id, team_id
WINDOW season AS (PARTITION BY competition_id, season_id)
