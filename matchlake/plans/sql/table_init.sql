WITH described AS (
    SELECT 'silver_team' AS table_name, list(column_name) AS names, list(column_type) AS types,
           (SELECT count(*) FROM stored_teams) AS row_count
    FROM (DESCRIBE stored_teams)
    UNION ALL
    SELECT 'silver_matches', list(column_name), list(column_type), (SELECT count(*) FROM stored_matches)
    FROM (DESCRIBE stored_matches)
    UNION ALL
    SELECT 'raw_matches', list(column_name), list(column_type), 0 FROM (DESCRIBE stored_raw_matches)
    UNION ALL
    SELECT 'gold_team_stats',
           ['team_id', 'team_name', 'matches_played', 'wins', 'losses', 'draws', 'total_goals_scored',
            'total_goals_conceded', 'goal_difference', 'avg_goals_scored', 'avg_goals_conceded',
            'last_updated'],
           ['BIGINT', 'STRING'] || repeat(['INT'], 7) || ['DOUBLE', 'DOUBLE', 'TIMESTAMP'], 0
    UNION ALL
    SELECT 'gold_league_standings',
           ['competition_id', 'team_id', 'team_name', 'rank', 'points', 'goal_difference',
            'matches_played', 'last_updated'],
           ['BIGINT', 'BIGINT', 'STRING'] || repeat(['INT'], 4) || ['TIMESTAMP'], 0)
SELECT table_name, column_name, ordinal::INT AS ordinal,
       CASE kind WHEN 'VARCHAR' THEN 'STRING' WHEN 'INTEGER' THEN 'INT'
                 WHEN 'TIMESTAMP' THEN 'TIMESTAMP_NTZ'
                 WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'TIMESTAMP' ELSE kind END AS data_type,
       row_count
FROM (SELECT *, unnest(names) AS column_name, unnest(types) AS kind,
             generate_subscripts(names, 1) AS ordinal
      FROM described)
