WITH RECURSIVE snapshots AS (SELECT * FROM bronze_snapshots),
${elements},
walked AS (
    SELECT object_name, child.key AS path, child.type, child.value
    FROM elements, json_each(doc) AS child
    UNION ALL
    SELECT object_name, parent.path || if(parent.type = 'ARRAY', '[]', '.' || child.key),
           child.type, child.value
    FROM walked AS parent, json_each(parent.value) AS child
    WHERE parent.type IN ('OBJECT', 'ARRAY'))
SELECT path,
       CASE WHEN type = 'VARCHAR' THEN 'STRING'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'NUMBER' ELSE type END AS json_type,
       count(*) AS occurrences, count(DISTINCT object_name) AS snapshots,
       min(object_name) AS first_object, max(object_name) AS last_object
FROM walked
GROUP BY ALL
