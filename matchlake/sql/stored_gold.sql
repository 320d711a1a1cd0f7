-- "gold", as built from the stored tables.
teams AS (SELECT * FROM stored_teams),
matches AS (SELECT * FROM stored_matches),
${gold}
