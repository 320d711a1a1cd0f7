WITH ${stored_gold}
SELECT team_id, wins, losses, draws
FROM gold
