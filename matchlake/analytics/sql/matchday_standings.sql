WITH ${stored_results},
numbered AS (SELECT * FROM season_sides WHERE matchday IS NOT NULL),
tables AS (
    SELECT competition_id, season_id, days.matchday, team_id,
           count(*) FILTER (s.matchday <= days.matchday) AS played,
           sum(if(s.matchday <= days.matchday, earned, 0))::BIGINT AS points,
           sum(if(s.matchday <= days.matchday, scored - conceded, 0))::BIGINT AS goal_difference,
           row_number() OVER (PARTITION BY competition_id, season_id, days.matchday
                              ORDER BY points DESC, goal_difference DESC, team_id)::INT AS rank
    FROM (SELECT DISTINCT competition_id, season_id, matchday FROM numbered) days
    JOIN numbered s USING (competition_id, season_id)
    GROUP BY competition_id, season_id, days.matchday, team_id)
SELECT *, lag(rank) OVER (PARTITION BY competition_id, season_id, team_id ORDER BY matchday) - rank
              AS places_gained
FROM tables
