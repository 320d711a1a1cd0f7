WITH ${deliveries},
${sightings},
marked AS (
    SELECT *, team_name IS DISTINCT FROM
                  lag(team_name) OVER (PARTITION BY team_id ORDER BY snapshot_ts, pos, side) AS is_new
    FROM sightings),
versions AS (
    SELECT team_id, version, team_name, count(*) AS sightings, min(snapshot_ts) AS valid_from
    FROM (SELECT *, sum(is_new::INT) OVER (PARTITION BY team_id ORDER BY snapshot_ts, pos, side)::INT
                        AS version
          FROM marked)
    GROUP BY ALL)
SELECT *, lead(valid_from) OVER (PARTITION BY team_id ORDER BY version) AS valid_to FROM versions
