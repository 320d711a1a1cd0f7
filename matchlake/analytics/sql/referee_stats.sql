WITH ${stored_results}
SELECT referee_primary_id AS referee_id,
       last(referee_primary_name ORDER BY match_date, match_id)
           FILTER (referee_primary_name IS NOT NULL) AS referee_name,
       count(*) AS matches, count(*) FILTER (home > away) AS home_wins,
       count(*) FILTER (home = away) AS draws, count(*) FILTER (home < away) AS away_wins,
       avg(home + away) AS goals_per_match, sum(usual) AS expected_home_wins
FROM (SELECT *, avg((home > away)::INT) OVER (PARTITION BY competition_id) AS usual FROM results)
WHERE referee_primary_id IS NOT NULL
GROUP BY ALL
