WITH ${upserted_teams}
SELECT * FROM teams
JOIN (SELECT team_id, max(snapshot_ts) AS last_seen FROM team_rows GROUP BY ALL) USING (team_id)
