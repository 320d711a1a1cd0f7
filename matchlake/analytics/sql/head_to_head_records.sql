WITH ${stored_results}
SELECT s.team_id AS team_a, opponent_id AS team_b, a.team_name AS name_a, b.team_name AS name_b,
       count(*) AS meetings, count(*) FILTER (outcome = 'W') AS a_wins,
       count(*) FILTER (outcome = 'D') AS draws, count(*) FILTER (outcome = 'L') AS b_wins,
       sum(scored)::BIGINT AS a_goals, sum(conceded)::BIGINT AS b_goals,
       last(match_id ORDER BY match_date, match_id) AS last_match_id, max(match_date) AS last_match_date
FROM sides s
LEFT JOIN stored_teams a ON a.team_id = s.team_id
LEFT JOIN stored_teams b ON b.team_id = opponent_id
WHERE s.team_id < opponent_id
GROUP BY ALL
