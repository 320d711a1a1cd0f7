WITH ${deliveries}
SELECT snapshot_ts, pos, field_name, match_id, lag(new_value) OVER arrival AS old_value, new_value
FROM (SELECT snapshot_ts, pos, match_id,
             COLUMNS(['status', 'utc_date', 'matchday', 'stage', 'home_team_id', 'away_team_id',
                      'winner', 'full_time_home', 'full_time_away', 'referee_primary_id'])::VARCHAR
      FROM identified)
UNPIVOT INCLUDE NULLS (new_value FOR field_name IN (COLUMNS(* EXCLUDE (snapshot_ts, pos, match_id))))
WINDOW arrival AS (PARTITION BY match_id, field_name ORDER BY snapshot_ts, pos)
QUALIFY row_number() OVER arrival > 1 AND old_value IS DISTINCT FROM new_value
