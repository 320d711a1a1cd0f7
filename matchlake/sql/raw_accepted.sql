-- "raw_rows": the dated documents of the snapshots that the raw load takes. "inserted": the new ones.
snapshots AS (SELECT * FROM bronze_snapshots),
${parsed},
raw_rows AS (
    SELECT object_name, pos, match_id, f['competition.name'] AS competition_name,
           f['homeTeam.name'] AS home_team_name, f['awayTeam.name'] AS away_team_name,
           match_clock AS match_date, f['status'] AS match_status, doc::VARCHAR AS raw_json
    FROM parsed
    WHERE (doc ->> 'utcDate') IS NOT NULL
      AND object_name NOT IN (
          SELECT object_name FROM parsed
          WHERE doc IS NULL
             OR (doc ->> 'utcDate') IS NOT NULL AND (match_id IS NULL OR match_clock IS NULL))),
inserted AS (
    SELECT (SELECT coalesce(max(id), 0) FROM stored_raw_matches)
               + row_number() OVER (ORDER BY object_name, pos) AS id, *
    FROM (SELECT DISTINCT ON (match_id) * FROM raw_rows ORDER BY object_name, pos)
    WHERE match_id NOT IN (SELECT match_id FROM stored_raw_matches))
