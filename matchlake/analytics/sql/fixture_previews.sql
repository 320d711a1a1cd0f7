WITH ${stored_results},
fixtures AS (
    SELECT match_id,
           (SELECT list(earned ORDER BY s.match_date DESC, s.match_id DESC)[:5] FROM sides s
            WHERE s.team_id = f.home_team_id AND s.match_date < f.match_date) AS home_form,
           (SELECT list(earned ORDER BY s.match_date DESC, s.match_id DESC)[:5] FROM sides s
            WHERE s.team_id = f.away_team_id AND s.match_date < f.match_date) AS away_form,
           (SELECT last(s.match_id ORDER BY s.match_date, s.match_id) FROM sides s
            WHERE s.team_id = f.home_team_id AND s.opponent_id = f.away_team_id
              AND s.match_date < f.match_date) AS last_meeting_id
    FROM matches f
    WHERE match_status IN ('SCHEDULED', 'TIMED') AND home_team_id <> away_team_id)
SELECT match_id, coalesce(len(home_form), 0)::INT AS home_recent,
       coalesce(list_sum(home_form), 0)::INT AS home_points,
       coalesce(len(away_form), 0)::INT AS away_recent,
       coalesce(list_sum(away_form), 0)::INT AS away_points, last_meeting_id
FROM fixtures
