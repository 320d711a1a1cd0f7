SELECT match_id, rule, competition_id
FROM (
    SELECT match_id, competition_id,
           finished AND (full_time_home IS NULL OR full_time_away IS NULL) AS "MISSING_SCORE",
           finished AND (home_team_id IS NULL OR away_team_id IS NULL) AS "MISSING_TEAM",
           home_team_id = away_team_id AS "SELF_MATCH",
           list_min([full_time_home, full_time_away, half_time_home, half_time_away, extra_time_home,
                     extra_time_away, penalties_home, penalties_away]) < 0 AS "NEGATIVE_GOALS",
           half_time_home > full_time_home OR half_time_away > full_time_away AS "HALF_ABOVE_FULL",
           finished AND duration = 'REGULAR' AND coalesce(winner, '') <> CASE
               WHEN full_time_home > full_time_away THEN 'HOME_TEAM'
               WHEN full_time_home < full_time_away THEN 'AWAY_TEAM'
               WHEN full_time_home = full_time_away THEN 'DRAW' END AS "WRONG_WINNER",
           coalesce(match_status, '') NOT IN (
               'SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED', 'FINISHED', 'POSTPONED', 'SUSPENDED',
               'CANCELLED', 'AWARDED') AS "UNKNOWN_STATUS",
           match_status IN ('IN_PLAY', 'PAUSED')
               AND updated_at AT TIME ZONE 'UTC' > match_date + INTERVAL 24 HOURS AS "STUCK"
    FROM (SELECT *, match_status = 'FINISHED' AS finished FROM stored_matches))
UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (match_id, competition_id))))
WHERE broken
