WITH ${stored_gold}
SELECT team_id, points
FROM gold
