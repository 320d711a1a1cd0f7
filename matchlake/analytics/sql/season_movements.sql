WITH ${stored_results},
years AS (
    SELECT team_id, (year(match_date) - (month(match_date) < 7)::INT)::INT AS playing_year,
           competition_id, count(*) AS played, avg(earned) AS points_per_match
    FROM sides
    WHERE stage = 'REGULAR_SEASON' AND competition_id IS NOT NULL
    GROUP BY team_id, playing_year, competition_id
    QUALIFY row_number() OVER (
        PARTITION BY team_id, playing_year ORDER BY played DESC, competition_id) = 1)
SELECT y.*, p.competition_id AS previous_competition_id,
       p.points_per_match AS previous_points_per_match, y.competition_id <> p.competition_id AS moved
FROM years y LEFT JOIN years p ON p.team_id = y.team_id AND p.playing_year = y.playing_year - 1
