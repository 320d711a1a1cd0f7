WITH ${deliveries},
matches AS (
    SELECT *
    FROM (SELECT *, unnest(generate_series(TIMESTAMPTZ '2026-02-01', TIMESTAMPTZ '2026-06-01',
                                           INTERVAL 1 MONTH)) AS as_of
          FROM (SELECT * FROM identified UNION ALL BY NAME SELECT * FROM stored_matches))
    WHERE snapshot_ts IS NULL OR snapshot_ts <= as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, match_id ORDER BY snapshot_ts DESC NULLS LAST, pos DESC) = 1),
${results}
SELECT as_of, team_id, count(*) AS played, sum(earned)::BIGINT AS points,
       sum(scored - conceded)::BIGINT AS goal_difference,
       row_number() OVER (
           PARTITION BY as_of ORDER BY points DESC, goal_difference DESC, team_id)::INT AS rank
FROM sides
GROUP BY as_of, team_id
