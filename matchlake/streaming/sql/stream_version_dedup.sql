SELECT DISTINCT match_id, last_updated, status,
       score.full_time.home AS full_time_home, score.full_time.away AS full_time_away
FROM match_documents
WHERE match_id <> 0
