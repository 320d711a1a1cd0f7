WITH snapshots AS (SELECT * FROM bronze_snapshots),
${silver_accepted},
${loaded}
SELECT loaded_matches.*, coalesce(created_at, TIMESTAMP '2026-06-01 02:00:00') AS created_at,
       TIMESTAMP '2026-06-01 02:00:00' AS updated_at
FROM loaded_matches LEFT JOIN stored_matches USING (match_id)
UNION ALL
SELECT * FROM stored_matches ANTI JOIN loaded_matches USING (match_id)
