SELECT team_id, match_id,
       (epoch_us(match_date) - epoch_us(lag(match_date) OVER (team ORDER BY match_date, match_id)))
           // 1000000 AS rest_seconds,
       count(*) OVER (team ORDER BY match_date
                      RANGE BETWEEN INTERVAL 336 HOURS PRECEDING AND CURRENT ROW EXCLUDE GROUP)
           AS matches_in_14_days,
       count(*) OVER (team ORDER BY epoch_us(match_date)
                      RANGE BETWEEN 86399999999 PRECEDING AND 86399999999 FOLLOWING) > 1 AS clash
FROM (SELECT *, unnest(list_distinct([home_team_id, away_team_id])) AS team_id FROM stored_matches)
WHERE coalesce(match_status, '') NOT IN ('CANCELLED', 'POSTPONED')
WINDOW team AS (PARTITION BY team_id)
