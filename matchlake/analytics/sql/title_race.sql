WITH ${stored_results},
lines AS (
    SELECT competition_id, season_id, team_id, coalesce(sum(earned), 0)::BIGINT AS points,
           count(*) - count(earned) AS remaining, points + 3 * remaining AS max_points
    FROM (SELECT competition_id, season_id, team_id, earned FROM sides
          UNION ALL
          SELECT competition_id, season_id, unnest([home_team_id, away_team_id]), NULL
          FROM matches
          WHERE home_team_id <> away_team_id
            AND match_status IN ('SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED', 'POSTPONED', 'SUSPENDED'))
    GROUP BY competition_id, season_id, team_id)
SELECT own.*, greatest(max(other.points) - own.points, 0) AS points_behind,
       CASE WHEN own.points > max(other.max_points) THEN 'CLINCHED'
            WHEN own.max_points < max(other.points) THEN 'OUT' ELSE 'OPEN' END AS verdict
FROM lines own
JOIN lines other ON other.competition_id = own.competition_id AND other.season_id = own.season_id
                AND other.team_id <> own.team_id
GROUP BY own.competition_id, own.season_id, own.team_id, own.points, own.remaining, own.max_points
