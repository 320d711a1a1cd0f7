SELECT CASE grouping(area_id, competition_id, season_id)
           WHEN 0 THEN 'SEASON' WHEN 1 THEN 'COMPETITION' WHEN 3 THEN 'AREA' ELSE 'ALL' END AS level,
       area_id, competition_id, season_id, count(*) AS matches, count(home) AS finished,
       count(*) FILTER (home > away) AS home_wins, count(*) FILTER (home = away) AS draws,
       count(*) FILTER (home < away) AS away_wins, coalesce(sum(home + away), 0)::BIGINT AS goals,
       avg(home + away) AS goals_per_match, median(home + away) AS median_goals
FROM (SELECT *, if(match_status = 'FINISHED', coalesce(full_time_home, 0), NULL) AS home,
             coalesce(full_time_away, 0) AS away
      FROM stored_matches)
GROUP BY ROLLUP (area_id, competition_id, season_id)
