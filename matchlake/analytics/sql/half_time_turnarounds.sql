WITH ${stored_results}
SELECT team_id, ['BEHIND', 'LEVEL', 'AHEAD'][sign(own - other) + 2] AS half_time_state,
       count(*) AS matches, count(*) FILTER (outcome = 'W') AS wins,
       count(*) FILTER (outcome = 'D') AS draws, count(*) FILTER (outcome = 'L') AS losses,
       avg(earned) AS points_per_match, sum(scored - own)::BIGINT AS second_half_scored,
       sum(conceded - other)::BIGINT AS second_half_conceded
FROM (SELECT *, if(is_home, half_time_home, half_time_away) AS own,
             if(is_home, half_time_away, half_time_home) AS other
      FROM sides)
WHERE own IS NOT NULL AND other IS NOT NULL
GROUP BY ALL
