WITH snapshots AS (SELECT * FROM bronze_snapshots),
${silver_accepted}
SELECT object_name, pos, match_id, f['status'] AS status FROM accepted
