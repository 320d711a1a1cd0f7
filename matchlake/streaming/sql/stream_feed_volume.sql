WITH ${deliveries}
SELECT snapshot_ts::DATE AS snapshot_day, competition_id, count(*) AS deliveries,
       count(*) FILTER (status = 'FINISHED') AS finished,
       count(*) FILTER (landed_at > snapshot_ts + INTERVAL 1 HOUR) AS late,
       count(*) FILTER (faulty) AS faulty
FROM deliveries
GROUP BY ALL
