WITH ${stored_results}
SELECT competition_id, season_id, team_id, count(*) AS played, count(*) FILTER (through) AS won,
       count(*) FILTER (through AND duration = 'EXTRA_TIME') AS won_in_extra_time,
       count(*) FILTER (through AND duration = 'PENALTIES') AS won_on_penalties,
       sum(scored + coalesce(if(is_home, extra_time_home, extra_time_away), 0))::BIGINT AS goals,
       coalesce(sum(if(is_home, penalties_home, penalties_away)), 0)::BIGINT AS shootout_goals,
       arg_max(stage, height) AS best_stage,
       count(*) FILTER (through AND stage = 'FINAL') > 0 AS champion
FROM (SELECT *, winner = if(is_home, 'HOME_TEAM', 'AWAY_TEAM') AS through,
             list_position(['LAST_16', 'QUARTER_FINALS', 'SEMI_FINALS', 'FINAL'], stage) AS height
      FROM season_sides)
WHERE height > 0
GROUP BY ALL
