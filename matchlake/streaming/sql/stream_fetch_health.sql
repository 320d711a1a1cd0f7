SELECT time_bucket(INTERVAL 6 HOURS, fetched_at) - to_hours(back) AS window_start, count(*) AS calls,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (http_status = 429) AS throttled, failed / calls AS failure_rate,
       coalesce(sum(strlen(body)) FILTER (http_status = 200), 0)::BIGINT AS body_bytes
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM (SELECT DISTINCT * FROM api_responses))
GROUP BY window_start
