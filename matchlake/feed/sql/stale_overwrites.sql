WITH ${deliveries},
kept AS (SELECT DISTINCT ON (match_id) * FROM identified ORDER BY snapshot_ts DESC, pos DESC),
freshest AS (
    SELECT DISTINCT ON (match_id) * FROM identified
    ORDER BY last_updated DESC NULLS LAST, snapshot_ts DESC, pos DESC)
SELECT match_id, kept.snapshot_ts AS kept_snapshot_ts, kept.last_updated AS kept_last_updated,
       kept.status AS kept_status, freshest.snapshot_ts AS freshest_snapshot_ts,
       freshest.last_updated AS freshest_last_updated, freshest.status AS freshest_status
FROM kept JOIN freshest USING (match_id)
WHERE kept.last_updated < freshest.last_updated
