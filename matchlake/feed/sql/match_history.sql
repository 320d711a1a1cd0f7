WITH ${deliveries},
marked AS (
    SELECT *, (status, utc_date, home_team_id, away_team_id, full_time_home, full_time_away) AS state,
           state IS DISTINCT FROM lag(state) OVER (PARTITION BY match_id ORDER BY snapshot_ts, pos)
               AS is_new
    FROM identified),
versions AS (
    SELECT match_id, version, status, utc_date, home_team_id, away_team_id, full_time_home,
           full_time_away, count(*) AS sightings, min(snapshot_ts) AS valid_from
    FROM (SELECT *, sum(is_new::INT) OVER (PARTITION BY match_id ORDER BY snapshot_ts, pos)::INT
                        AS version
          FROM marked)
    GROUP BY ALL)
SELECT *, lead(valid_from) OVER (PARTITION BY match_id ORDER BY version) AS valid_to FROM versions
