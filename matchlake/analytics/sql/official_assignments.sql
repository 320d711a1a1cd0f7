WITH listed AS (
    SELECT match_id, match_date, unnest([home_team_id, away_team_id]) AS team_id, item.key AS place,
           try_cast(regexp_extract(item.value ->> 'id', '^-?\d+$') AS BIGINT) AS referee_id
    FROM stored_matches, json_each(referees) AS item
    WHERE json_type(referees) = 'ARRAY')
SELECT referee_id, team_id, count(DISTINCT match_id) AS matches,
       count(DISTINCT match_id) FILTER (place = '0') AS as_primary,
       min(match_date) AS first_match_date, max(match_date) AS last_match_date
FROM listed
WHERE referee_id IS NOT NULL AND team_id IS NOT NULL
GROUP BY ALL
