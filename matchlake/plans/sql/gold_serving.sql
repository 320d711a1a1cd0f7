SELECT phase, team_id, team_name, matches_played, points,
       run_time AS stats_updated, run_time AS standings_updated
FROM (
    (WITH teams AS (SELECT * FROM stored_teams),
     matches AS (SELECT * FROM stored_matches),
     ${gold}
     SELECT 'BEFORE_LOAD' AS phase, TIMESTAMP '2026-05-31 02:00:00' AS run_time, * FROM gold)
    UNION ALL
    (WITH snapshots AS (SELECT * FROM bronze_snapshots),
     ${loaded_silver},
     ${gold}
     SELECT 'AFTER_LOAD', TIMESTAMP '2026-06-01 02:00:00', * FROM gold))
