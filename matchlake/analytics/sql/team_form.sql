WITH ${stored_results}
SELECT team_id, match_id, row_number() OVER recent AS match_number,
       string_agg(outcome, '') OVER recent AS form, (sum(earned) OVER recent)::BIGINT AS form_points,
       (sum(scored) OVER recent)::BIGINT AS form_scored,
       (sum(conceded) OVER recent)::BIGINT AS form_conceded
FROM sides
WINDOW recent AS (PARTITION BY team_id ORDER BY match_date, match_id ROWS 4 PRECEDING)
