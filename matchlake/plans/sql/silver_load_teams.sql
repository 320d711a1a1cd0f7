WITH snapshots AS (SELECT * FROM bronze_snapshots),
${silver_accepted},
${loaded},
team_rows AS (SELECT * FROM loaded_sides UNION ALL BY NAME SELECT * FROM stored_teams),
${merged_teams}
SELECT * FROM teams
