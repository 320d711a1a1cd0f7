SELECT match_id,
       if(json_type(raw_json, '$.group') = 'VARCHAR', raw_json ->> '$.group', NULL) AS group_name,
       if(json_type(raw_json, '$.venue') = 'VARCHAR', raw_json ->> '$.venue', NULL) AS venue,
       if(json_type(raw_json, '$.attendance') LIKE '%BIGINT',
          try_cast(raw_json ->> '$.attendance' AS BIGINT), NULL) AS attendance,
       try_cast((raw_json -> '$.odds.homeWin')::VARCHAR AS DOUBLE) AS home_odds,
       try_cast((raw_json -> '$.odds.draw')::VARCHAR AS DOUBLE) AS draw_odds,
       try_cast((raw_json -> '$.odds.awayWin')::VARCHAR AS DOUBLE) AS away_odds
FROM stored_matches
