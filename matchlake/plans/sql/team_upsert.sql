WITH ${upserted_teams}
SELECT teams.*,
       CASE WHEN stored_teams.team_id IS NULL THEN 'INSERTED'
            WHEN teams IS NOT DISTINCT FROM stored_teams THEN 'UNCHANGED'
            ELSE 'UPDATED' END AS change_type
FROM teams LEFT JOIN stored_teams ON teams.team_id = stored_teams.team_id
