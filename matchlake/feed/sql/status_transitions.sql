WITH ${deliveries},
moves AS (
    SELECT match_id, lag(status) OVER arrival AS from_status, status AS to_status,
           (epoch_us(snapshot_ts) - epoch_us(lag(snapshot_ts) OVER arrival)) / 1e6 AS gap
    FROM identified
    WINDOW arrival AS (PARTITION BY match_id ORDER BY snapshot_ts, pos)
    QUALIFY gap IS NOT NULL AND from_status IS DISTINCT FROM to_status)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT match_id) AS matches,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share, avg(gap) AS mean_gap_seconds
FROM moves
GROUP BY from_status, to_status
