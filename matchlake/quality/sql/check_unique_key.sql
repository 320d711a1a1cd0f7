SELECT if(grouping(snapshot_ts) = 1, 'match', 'snapshot_match') AS key_name, snapshot_ts, match_id,
       count(*) AS row_count, count(DISTINCT (snapshot_ts, pos)) AS documents
FROM match_documents
WHERE match_id IS NOT NULL
GROUP BY GROUPING SETS ((match_id), (snapshot_ts, match_id))
HAVING count(*) > 1
