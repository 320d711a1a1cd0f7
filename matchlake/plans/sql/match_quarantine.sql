WITH ${deliveries}
SELECT snapshot_ts, pos, match_id,
       CASE WHEN coalesce(utc_date, '') = '' THEN 'kick-off time is missing'
            WHEN match_date IS NULL THEN 'kick-off time is malformed'
            WHEN updated_text <> '' AND last_updated IS NULL THEN 'time of last update is malformed'
            WHEN 0 IN (home_team_id, away_team_id) THEN 'a side has team id 0'
            ELSE 'a team has no name' END AS fault
FROM identified
WHERE faulty
