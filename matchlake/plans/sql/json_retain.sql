WITH snapshots AS (SELECT * FROM bronze_snapshots),
${silver_accepted},
${loaded}
SELECT match_id, referees, raw_json FROM loaded_matches
