WITH ${deliveries}
SELECT snapshot_ts, count(*) AS documents,
       count(match_id) FILTER (number = 1) AS first_arrivals,
       count(match_id) FILTER (number = versions) AS last_arrivals,
       first_arrivals = 0 AND last_arrivals = 0 AS superseded
FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY snapshot_ts, pos) AS number,
             count(*) OVER (PARTITION BY match_id) AS versions
      FROM docs)
GROUP BY snapshot_ts
