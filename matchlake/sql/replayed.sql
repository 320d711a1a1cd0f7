-- "gold", as built from the bronze snapshots alone.
snapshots AS (SELECT * FROM bronze_snapshots),
${silver_accepted},
${loaded},
team_rows AS (SELECT * FROM loaded_sides),
${merged_teams},
matches AS (SELECT * FROM loaded_matches),
${gold}
