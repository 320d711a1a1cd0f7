-- Follows a table "snapshots". "parsed": every element, with its declared fields in the map "f".
${elements},
declared AS (
    SELECT unnest(['area', 'competition', 'season', 'homeTeam', 'awayTeam', 'score',
                   'score.fullTime', 'score.halfTime', 'score.extraTime', 'score.penalties',
                   'referees[]']) AS field, 'OBJECT' AS kind
    UNION ALL SELECT 'referees', 'ARRAY'
    UNION ALL SELECT unnest(['id', 'area.id', 'competition.id', 'season.id', 'homeTeam.id',
                             'awayTeam.id', 'referees[].id']), 'BIGINT'
    UNION ALL SELECT unnest(['matchday', 'score.fullTime.home', 'score.fullTime.away',
                             'score.halfTime.home', 'score.halfTime.away',
                             'score.extraTime.home', 'score.extraTime.away',
                             'score.penalties.home', 'score.penalties.away']), 'INT'
    UNION ALL SELECT unnest(['utcDate', 'lastUpdated', 'status', 'stage', 'area.name',
                             'competition.code', 'competition.name', 'score.winner',
                             'score.duration', 'homeTeam.name', 'homeTeam.shortName',
                             'homeTeam.tla', 'homeTeam.crest', 'awayTeam.name',
                             'awayTeam.shortName', 'awayTeam.tla', 'awayTeam.crest',
                             'referees[].name', 'referees[].nationality']), 'TEXT'),
fields AS (
    SELECT object_name, pos, path, field, type,
           CASE WHEN kind IN ('OBJECT', 'ARRAY') THEN if(type = kind, kind, NULL)
                WHEN type IN ('OBJECT', 'ARRAY') THEN NULL
                WHEN kind = 'TEXT' THEN atom
                WHEN NOT regexp_full_match(atom, '-?\d+') THEN NULL
                WHEN kind = 'INT' THEN try_cast(atom AS INT)::VARCHAR
                ELSE try_cast(atom AS BIGINT)::VARCHAR END AS value
    FROM (SELECT object_name, pos, node.fullkey[3:] AS path, node.type, node.atom ->> '$' AS atom
          FROM elements, json_tree(doc) AS node)
    JOIN declared ON field = regexp_replace(path, '\[\d+\]', '[]')),
typed AS (
    SELECT object_name, pos, map(list(path), list(value)) AS f,
           bool_or(value IS NULL AND (type <> 'NULL' OR field = 'referees[]')) AS mistyped
    FROM fields
    GROUP BY ALL),
texts AS (SELECT unnest([f['utcDate'], f['lastUpdated']]) AS text FROM typed),
${times},
parsed AS (
    SELECT object_name, pos, doc, f, mistyped, f['id']::BIGINT AS match_id,
           k.instant AS match_date, k.clock AS match_clock, u.instant AS last_updated,
           coalesce(match_id <> 0, false) AS identified,
           coalesce(identified AND (f['competition.code'] = 'PL' OR f['competition.id'] = '2021'),
                    false) AS tracked,
           coalesce(mistyped OR k.instant IS NULL OR (f['lastUpdated'] <> '' AND u.instant IS NULL)
                    OR f['homeTeam.id'] = '0' OR f['awayTeam.id'] = '0'
                    OR (f['homeTeam.id'] IS NOT NULL AND f['homeTeam.name'] IS NULL)
                    OR (f['awayTeam.id'] IS NOT NULL AND f['awayTeam.name'] IS NULL),
                    false) AS faulty
    FROM elements
    LEFT JOIN typed USING (object_name, pos)
    LEFT JOIN times k ON k.text = f['utcDate']
    LEFT JOIN times u ON u.text = f['lastUpdated'])
