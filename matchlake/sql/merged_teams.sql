-- Follows a table "team_rows" with a sortable "arrival". The last known value of each column.
teams AS (
    SELECT team_id,
           last(team_name ORDER BY arrival NULLS FIRST) AS team_name,
           last(short_name ORDER BY arrival NULLS FIRST) FILTER (short_name IS NOT NULL) AS short_name,
           last(tla ORDER BY arrival NULLS FIRST) FILTER (tla IS NOT NULL) AS tla,
           last(crest ORDER BY arrival NULLS FIRST) FILTER (crest IS NOT NULL) AS crest
    FROM team_rows
    GROUP BY team_id)
