SELECT DISTINCT fetch_id, fetched_at, endpoint, http_status,
       CASE WHEN http_status = 200 THEN 'body is not valid JSON'
            ELSE coalesce('status ' || http_status, 'no answer') END AS reason
FROM api_responses
WHERE (http_status = 200 AND json_valid(body)) IS NOT TRUE
