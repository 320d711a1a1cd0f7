WITH ${deliveries},
states AS (
    (WITH matches AS (SELECT * FROM stored_matches),
     ${counted}
     SELECT team_id, scored, conceded, earned, 0 AS is_after, -1 AS sign FROM counted)
    UNION ALL
    (WITH ${updated_matches},
     ${counted}
     SELECT team_id, scored, conceded, earned, 1, 1 FROM counted))
SELECT team_id, sum(is_after)::BIGINT AS played, sum(is_after * s.scored)::BIGINT AS scored,
       sum(is_after * s.conceded)::BIGINT AS conceded, sum(is_after * earned)::BIGINT AS points,
       sum(sign)::BIGINT AS played_change, sum(sign * s.scored)::BIGINT AS scored_change,
       sum(sign * s.conceded)::BIGINT AS conceded_change, sum(sign * earned)::BIGINT AS points_change
FROM states s
GROUP BY team_id
HAVING [played_change, scored_change, conceded_change, points_change] <> [0, 0, 0, 0]
