WITH ${deliveries},
scores AS (
    SELECT *, coalesce(full_time_home, 0) AS home, coalesce(full_time_away, 0) AS away,
           [home, away] <> lag([home, away]) OVER (PARTITION BY match_id ORDER BY snapshot_ts, pos)
               AS corrected
    FROM identified
    WHERE status = 'FINISHED')
SELECT match_id, count(*) FILTER (corrected) AS corrections,
       first(home ORDER BY snapshot_ts, pos) AS first_home,
       first(away ORDER BY snapshot_ts, pos) AS first_away,
       last(home ORDER BY snapshot_ts, pos) AS last_home,
       last(away ORDER BY snapshot_ts, pos) AS last_away,
       max(snapshot_ts) FILTER (corrected) AS last_corrected_at,
       sign(first_home - first_away) <> sign(last_home - last_away) AS outcome_changed
FROM scores
GROUP BY match_id
HAVING corrections > 0
