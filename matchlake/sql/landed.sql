-- The objects that the responses become.
landed AS (
    SELECT 'bronze/matches/matches_' || strftime(fetched_at, '%Y%m%dT%H%M%SZ') || '.json'
               AS object_name,
           body AS payload
    FROM api_responses
    WHERE http_status = 200 AND json_valid(body)
    QUALIFY row_number() OVER (PARTITION BY object_name ORDER BY fetched_at DESC, fetch_id DESC) = 1)
