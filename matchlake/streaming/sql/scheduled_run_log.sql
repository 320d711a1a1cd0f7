SELECT 1 AS run, * FROM (
    WITH snapshots AS (
        SELECT * FROM bronze_snapshots WHERE landed_at < TIMESTAMPTZ '2026-02-20 02:00:00+00'),
    ${run_counts})
UNION ALL
SELECT 2, * FROM (
    WITH snapshots AS (SELECT * FROM bronze_snapshots),
    ${run_counts})
UNION ALL
SELECT 3, * FROM (
    WITH ${landed},
    -- What run 2 loaded from a replaced object stays, and its replacement arrives right after it.
    snapshots AS (
        SELECT object_name || '+' AS object_name, payload FROM landed
        UNION ALL
        SELECT object_name, payload FROM bronze_snapshots),
    ${run_counts})
