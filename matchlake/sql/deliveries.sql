-- "deliveries": every typed document, flattened. "docs": each once. "identified": those with an id.
texts AS (SELECT unnest([utc_date, last_updated]) AS text FROM match_documents),
${times},
deliveries AS (
    SELECT snapshot_ts, pos, landed_at, match_id, utc_date, status, matchday, stage,
           d.last_updated AS updated_text, home_team, away_team,
           competition.id AS competition_id, competition.code AS competition_code,
           season.id AS season_id, area.id AS area_id, area.name AS area_name,
           k.instant AS match_date, k.clock AS match_clock, u.instant AS last_updated,
           status AS match_status, score.winner AS winner, score.duration AS duration,
           score.full_time.home AS full_time_home, score.full_time.away AS full_time_away,
           score.half_time.home AS half_time_home, score.half_time.away AS half_time_away,
           score.extra_time.home AS extra_time_home, score.extra_time.away AS extra_time_away,
           score.penalties.home AS penalties_home, score.penalties.away AS penalties_away,
           home_team.id AS home_team_id, away_team.id AS away_team_id,
           referees[1].id AS referee_primary_id, referees[1].name AS referee_primary_name,
           referees[1].nationality AS referee_primary_nationality,
           coalesce(match_id <> 0 AND (competition.code = 'PL' OR competition.id = 2021), false)
               AS tracked,
           coalesce(k.instant IS NULL OR (d.last_updated <> '' AND u.instant IS NULL)
                    OR home_team.id = 0 OR (home_team.id IS NOT NULL AND home_team.name IS NULL)
                    OR away_team.id = 0 OR (away_team.id IS NOT NULL AND away_team.name IS NULL),
                    false) AS faulty
    FROM match_documents d
    LEFT JOIN times k ON k.text = d.utc_date
    LEFT JOIN times u ON u.text = d.last_updated),
docs AS (SELECT DISTINCT ON (snapshot_ts, pos) * FROM deliveries),
identified AS (SELECT * FROM docs WHERE match_id <> 0)
