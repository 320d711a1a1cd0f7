SELECT competition_id, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds, resumed IS NULL AS ongoing
FROM (SELECT *, coalesce(resumed, (SELECT max(snapshot_ts) FROM match_documents)) AS gap_end
      FROM (SELECT *, lead(gap_start) OVER (PARTITION BY competition_id ORDER BY gap_start) AS resumed
            FROM (SELECT DISTINCT competition.id AS competition_id, snapshot_ts AS gap_start
                  FROM match_documents
                  WHERE competition.id IS NOT NULL)))
WHERE gap_end > gap_start + INTERVAL 24 HOURS
