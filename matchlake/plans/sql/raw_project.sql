WITH ${raw_accepted}
SELECT * FROM raw_rows
