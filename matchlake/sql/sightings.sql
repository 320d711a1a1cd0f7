-- Follows "docs". Each named team of each document.
sightings AS (
    SELECT snapshot_ts, pos, match_id, side, team.id AS team_id, team.name AS team_name,
           team.short_name AS short_name, team.tla AS tla, team.crest AS crest
    FROM (SELECT *, 0 AS side, home_team AS team FROM docs
          UNION ALL SELECT *, 1, away_team FROM docs)
    WHERE team.id <> 0 AND team.name IS NOT NULL)
