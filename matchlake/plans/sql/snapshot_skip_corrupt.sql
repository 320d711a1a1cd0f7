WITH snapshots AS (SELECT * FROM bronze_snapshots),
${elements}
SELECT object_name, strlen(payload) AS size_bytes,
       CASE WHEN NOT json_valid(payload) THEN 'payload is not valid JSON'
            WHEN json_type(body) = 'OBJECT' THEN 'matches is not an array'
            ELSE 'payload is not a JSON object' END AS reason
FROM opened
WHERE NOT readable
