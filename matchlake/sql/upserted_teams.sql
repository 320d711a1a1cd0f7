-- "teams", after the sides of all typed documents with a match id are merged into the stored ones.
${deliveries},
${sightings},
team_rows AS (
    SELECT *, {snapshot_ts: snapshot_ts, pos: pos, side: side} AS arrival
    FROM sightings
    WHERE match_id <> 0
    UNION ALL BY NAME
    SELECT * FROM stored_teams),
${merged_teams}
