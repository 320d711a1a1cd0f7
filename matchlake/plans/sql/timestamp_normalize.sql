WITH ${deliveries}
SELECT snapshot_ts, pos, match_date, match_clock, last_updated,
       coalesce(utc_date <> '' AND match_date IS NULL
                OR updated_text <> '' AND last_updated IS NULL, false) AS malformed
FROM deliveries
