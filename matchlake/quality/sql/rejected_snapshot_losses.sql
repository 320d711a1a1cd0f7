WITH snapshots AS (SELECT * FROM bronze_snapshots),
${silver_accepted},
newest AS (
    SELECT DISTINCT ON (match_id) * FROM parsed
    WHERE tracked AND NOT faulty
    ORDER BY object_name DESC, pos DESC),
loaded AS (SELECT DISTINCT ON (match_id) * FROM accepted ORDER BY object_name DESC, pos DESC)
SELECT match_id, newest.object_name, newest.pos, newest.f['status'] AS lost_status,
       loaded.object_name AS loaded_object_name, loaded.f['status'] AS loaded_status
FROM newest LEFT JOIN loaded USING (match_id)
WHERE newest.object_name IS DISTINCT FROM loaded.object_name
