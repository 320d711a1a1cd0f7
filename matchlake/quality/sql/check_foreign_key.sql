WITH ${deliveries}
SELECT origin, team_id, count(*) FILTER (is_home) AS home_refs,
       count(*) FILTER (NOT is_home) AS away_refs, min(match_id) AS lowest_match_id
FROM (SELECT *, unnest([home_team_id, away_team_id]) AS team_id, unnest([true, false]) AS is_home
      FROM (SELECT 'STORED' AS origin, match_id, home_team_id, away_team_id FROM stored_matches
            UNION ALL
            SELECT 'INCOMING', match_id, home_team_id, away_team_id FROM docs))
WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT team_id FROM stored_teams)
GROUP BY ALL
