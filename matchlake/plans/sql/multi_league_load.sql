WITH snapshots AS (SELECT * FROM bronze_snapshots),
${parsed},
accepted AS (
    SELECT * FROM parsed
    WHERE identified
      AND object_name NOT IN (
          SELECT object_name FROM parsed WHERE doc IS NULL OR identified AND faulty)),
${loaded}
SELECT competition_id, season_id, count(*) AS matches,
       count(*) FILTER (match_status = 'FINISHED') AS finished,
       list_unique(list(home_team_id) || list(away_team_id))::BIGINT AS teams,
       min(match_date) AS first_kickoff, max(match_date) AS last_kickoff
FROM loaded_matches
GROUP BY ALL
