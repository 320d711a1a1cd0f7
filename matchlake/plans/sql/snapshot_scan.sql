WITH snapshots AS (SELECT * FROM bronze_snapshots),
${elements}
SELECT object_name, strlen(payload) AS size_bytes, readable, len(listed)::INT AS elements FROM opened
