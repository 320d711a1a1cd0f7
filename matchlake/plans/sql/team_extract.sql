WITH ${deliveries}
SELECT snapshot_ts, pos, is_home, team.id AS team_id, team.name AS team_name,
       team.short_name AS short_name, team.tla AS tla, team.crest AS crest
FROM (SELECT *, unnest([true, false]) AS is_home, unnest([home_team, away_team]) AS team
      FROM deliveries)
WHERE tracked AND team.id <> 0 AND team.name IS NOT NULL
