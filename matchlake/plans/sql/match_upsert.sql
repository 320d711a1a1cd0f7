WITH ${deliveries},
latest AS (
    SELECT match_id, competition_id, season_id, matchday, stage, area_id, area_name, match_date,
           last_updated, match_status, winner, duration, full_time_home, full_time_away,
           half_time_home, half_time_away, extra_time_home, extra_time_away, penalties_home,
           penalties_away, home_team_id, away_team_id, referee_primary_id, referee_primary_name,
           referee_primary_nationality
    FROM identified
    WHERE NOT faulty
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY snapshot_ts DESC, pos DESC) = 1)
SELECT latest.*, coalesce(created_at, TIMESTAMP '2026-06-01 02:00:00') AS created_at,
       TIMESTAMP '2026-06-01 02:00:00' AS updated_at
FROM latest LEFT JOIN stored_matches USING (match_id)
UNION ALL
SELECT * EXCLUDE (referees, raw_json) FROM stored_matches ANTI JOIN latest USING (match_id)
