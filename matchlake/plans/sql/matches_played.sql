WITH ${stored_gold}
SELECT team_id, matches_played
FROM gold
