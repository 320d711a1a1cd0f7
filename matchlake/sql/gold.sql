-- Follows tables "teams" and "matches". The columns of both gold tables.
${counted},
gold AS (
    SELECT *, 2021::BIGINT AS competition_id, TIMESTAMP '2026-06-01 02:00:00' AS last_updated,
           row_number() OVER (
               ORDER BY points DESC, goal_difference DESC, team_name COLLATE en, team_id)::INT AS rank
    FROM (
        SELECT team_id, team_name, count(match_id)::INT AS matches_played,
               count(*) FILTER (won)::INT AS wins, count(*) FILTER (lost)::INT AS losses,
               count(*) FILTER (home = away)::INT AS draws,
               coalesce(sum(scored), 0)::INT AS total_goals_scored,
               coalesce(sum(conceded), 0)::INT AS total_goals_conceded,
               coalesce(sum(scored - conceded), 0)::INT AS goal_difference,
               coalesce(avg(scored), 0) AS avg_goals_scored,
               coalesce(avg(conceded), 0) AS avg_goals_conceded,
               coalesce(sum(earned), 1)::INT AS points
        FROM teams LEFT JOIN counted USING (team_id)
        GROUP BY team_id, team_name))
