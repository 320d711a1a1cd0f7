SELECT match_id,
       first(match_id) OVER (fixture ORDER BY last_updated DESC NULLS LAST, match_id DESC)
           AS kept_match_id,
       match_date::DATE AS match_day, count(*) OVER fixture AS copies,
       count(DISTINCT (full_time_home, full_time_away)) OVER fixture > 1 AS scores_differ
FROM stored_matches
WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL
WINDOW fixture AS (PARTITION BY home_team_id, away_team_id, match_date::DATE)
QUALIFY copies > 1
