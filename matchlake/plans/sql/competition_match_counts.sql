SELECT competition_id, count(*) AS n FROM stored_matches GROUP BY ALL
