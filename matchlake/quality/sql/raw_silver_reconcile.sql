SELECT coalesce(r.match_id, s.match_id) AS match_id,
       CASE WHEN r.match_id = s.match_id THEN 'BOTH' WHEN s.match_id IS NULL THEN 'RAW_ONLY'
            ELSE 'SILVER_ONLY' END AS presence,
       r.match_status AS raw_status, s.match_status AS silver_status,
       CASE WHEN presence = 'BOTH' THEN raw_status IS DISTINCT FROM silver_status END AS status_differs,
       (floor(epoch(s.match_date)) - floor(epoch(r.match_date)))::BIGINT AS kickoff_shift_seconds,
       CASE WHEN presence = 'BOTH' THEN r.home_team_name IS DISTINCT FROM home.team_name
                                     OR r.away_team_name IS DISTINCT FROM away.team_name
       END AS names_differ
FROM stored_raw_matches r
FULL JOIN stored_matches s ON r.match_id = s.match_id
LEFT JOIN stored_teams home ON home.team_id = s.home_team_id
LEFT JOIN stored_teams away ON away.team_id = s.away_team_id
