-- Follows a table "snapshots". "teams" and "matches": the stored tables once those are loaded.
${silver_accepted},
${loaded},
team_rows AS (SELECT * FROM loaded_sides UNION ALL BY NAME SELECT * FROM stored_teams),
${merged_teams},
matches AS (
    SELECT * FROM loaded_matches
    UNION ALL BY NAME
    SELECT * FROM stored_matches ANTI JOIN loaded_matches USING (match_id))
