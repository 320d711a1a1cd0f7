WITH ${stored_results}
SELECT competition_id, season_id, team_id, count(*) AS played, count(strength) AS rated,
       avg(earned) AS points_per_match, avg(strength) AS opponent_strength
FROM (SELECT *, (SELECT avg(o.earned) FROM season_sides o
                 WHERE o.competition_id = s.competition_id AND o.season_id = s.season_id
                   AND o.team_id = s.opponent_id AND o.opponent_id <> s.team_id) AS strength
      FROM season_sides s)
GROUP BY ALL
