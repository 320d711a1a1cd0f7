-- Follows a table "snapshots". The tracked documents of the sound ones.
${parsed},
accepted AS (
    SELECT * FROM parsed
    WHERE tracked
      AND object_name NOT IN (SELECT object_name FROM parsed WHERE doc IS NULL OR tracked AND faulty))
