-- Follows "accepted". "loaded_matches": each match's last document. "loaded_sides": every side.
loaded_matches AS (
    SELECT match_id, f['competition.id']::BIGINT AS competition_id,
           f['season.id']::BIGINT AS season_id, f['matchday']::INT AS matchday, f['stage'] AS stage,
           f['area.id']::BIGINT AS area_id, f['area.name'] AS area_name, match_date, last_updated,
           f['status'] AS match_status, f['score.winner'] AS winner, f['score.duration'] AS duration,
           f['score.fullTime.home']::INT AS full_time_home,
           f['score.fullTime.away']::INT AS full_time_away,
           f['score.halfTime.home']::INT AS half_time_home,
           f['score.halfTime.away']::INT AS half_time_away,
           f['score.extraTime.home']::INT AS extra_time_home,
           f['score.extraTime.away']::INT AS extra_time_away,
           f['score.penalties.home']::INT AS penalties_home,
           f['score.penalties.away']::INT AS penalties_away,
           f['homeTeam.id']::BIGINT AS home_team_id, f['awayTeam.id']::BIGINT AS away_team_id,
           f['referees[0].id']::BIGINT AS referee_primary_id,
           f['referees[0].name'] AS referee_primary_name,
           f['referees[0].nationality'] AS referee_primary_nationality,
           coalesce(doc ->> 'referees', '[]') AS referees, doc::VARCHAR AS raw_json
    FROM accepted
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY object_name DESC, pos DESC) = 1),
loaded_sides AS (
    SELECT {name: object_name, pos: pos, away: side = 'awayTeam'} AS arrival,
           f[side || '.id']::BIGINT AS team_id, f[side || '.name'] AS team_name,
           f[side || '.shortName'] AS short_name, f[side || '.tla'] AS tla,
           f[side || '.crest'] AS crest
    FROM (SELECT *, unnest(['homeTeam', 'awayTeam']) AS side FROM accepted)
    WHERE team_id IS NOT NULL)
