WITH ${deliveries},
merged AS (
    SELECT DISTINCT match_id, TIMESTAMP '2026-06-01 02:00:00' AS run_time
    FROM identified
    WHERE NOT faulty)
SELECT match_id, coalesce(created_at, run_time) AS created_at,
       coalesce(run_time, updated_at) AS updated_at
FROM merged FULL JOIN stored_matches USING (match_id)
