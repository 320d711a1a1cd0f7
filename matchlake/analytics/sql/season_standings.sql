WITH matches AS (SELECT * FROM stored_matches),
${counted},
entered AS (
    SELECT DISTINCT competition_id, season_id, unnest([home_team_id, away_team_id]) AS team_id
    FROM matches),
lines AS (
    SELECT e.*, coalesce(sum(earned), 1)::INT AS points,
           coalesce(sum(scored - conceded), 0)::INT AS goal_difference,
           count(match_id)::INT AS matches_played
    FROM entered e
    LEFT JOIN counted c ON c.team_id = e.team_id AND c.season_id IS NOT DISTINCT FROM e.season_id
                       AND c.competition_id IS NOT DISTINCT FROM e.competition_id
    GROUP BY ALL)
SELECT competition_id, season_id, team_id, team_name,
       row_number() OVER (
           PARTITION BY competition_id, season_id
           ORDER BY points DESC, goal_difference DESC, team_name COLLATE en, team_id)::INT AS rank,
       points, goal_difference, matches_played
FROM lines JOIN stored_teams USING (team_id)
