WITH snapshots AS (SELECT * FROM bronze_snapshots),
${parsed},
judged AS (
    SELECT *, (doc ->> 'utcDate') IS NOT NULL AS wanted,
           CASE WHEN doc IS NULL THEN 'not a JSON object'
                WHEN NOT wanted THEN NULL
                WHEN match_id IS NULL THEN 'match id is missing or not an integer'
                WHEN coalesce(f['utcDate'], '') = '' THEN 'kick-off time is empty or not text'
                WHEN match_clock IS NULL THEN 'kick-off time is malformed' END AS cause
    FROM parsed)
${load_report}
