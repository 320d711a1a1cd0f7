-- "results" and their "sides", among the stored matches.
matches AS (SELECT * EXCLUDE (raw_json, referees) FROM stored_matches),
${results}
