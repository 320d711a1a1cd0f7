WITH cells AS (
    SELECT *, regexp_matches(column_name, '(_id|matchday|_home|_away)$') AS is_integer
    FROM (SELECT year(match_date)::INT AS match_year,
                 COLUMNS(* EXCLUDE (referees, raw_json))::VARCHAR
          FROM stored_matches)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (match_year)))))
SELECT match_year, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count, count(DISTINCT cell) AS distinct_count,
       min(try_cast(cell AS BIGINT)) FILTER (is_integer) AS min_value,
       max(try_cast(cell AS BIGINT)) FILTER (is_integer) AS max_value
FROM cells
GROUP BY ALL
