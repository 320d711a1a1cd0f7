WITH snapshots AS (SELECT * FROM bronze_snapshots),
${parsed},
judged AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'not a JSON object'
                   WHEN NOT (tracked AND faulty) THEN NULL
                   WHEN mistyped THEN 'a field has the wrong type'
                   WHEN coalesce(f['utcDate'], '') = '' THEN 'kick-off time is missing'
                   WHEN match_date IS NULL THEN 'kick-off time is malformed'
                   WHEN f['lastUpdated'] <> '' AND last_updated IS NULL
                       THEN 'time of last update is malformed'
                   WHEN '0' IN (f['homeTeam.id'], f['awayTeam.id']) THEN 'a side has team id 0'
                   ELSE 'a team has no name' END AS cause,
           tracked AS wanted
    FROM parsed)
${load_report}
