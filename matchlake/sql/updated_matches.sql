-- Follows "identified". Each match as its last document, else as its stored row.
matches AS (
    SELECT *
    FROM (SELECT * FROM identified UNION ALL BY NAME SELECT * FROM stored_matches)
    QUALIFY row_number() OVER (
        PARTITION BY match_id ORDER BY snapshot_ts DESC NULLS LAST, pos DESC) = 1)
