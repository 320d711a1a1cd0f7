WITH ${deliveries}
SELECT DISTINCT ON (match_id)
       match_id, competition_id, match_date AS kickoff, landed_at AS first_visible_at,
       (floor(epoch(landed_at)) - floor(epoch(match_date)))::BIGINT AS latency_seconds
FROM identified
WHERE status = 'FINISHED' AND match_date IS NOT NULL
ORDER BY landed_at, snapshot_ts, pos
