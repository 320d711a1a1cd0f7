SELECT landed_at::DATE AS landed_day, count(*) AS objects, sum(strlen(payload))::BIGINT AS size_bytes,
       count(*) FILTER (is_copy) AS copies, sum(if(is_copy, strlen(payload), 0))::BIGINT AS copy_bytes
FROM (SELECT *, object_name > min(object_name) OVER (PARTITION BY payload) AS is_copy
      FROM bronze_snapshots)
GROUP BY ALL
