WITH RECURSIVE ${stored_results},
links AS (
    SELECT DISTINCT team_id, opponent_id FROM sides
    WHERE opponent_id IN (SELECT team_id FROM stored_teams)),
reached AS (
    SELECT team_id, team_id AS origin FROM stored_teams
    UNION
    SELECT opponent_id, origin FROM reached JOIN links USING (team_id) WHERE origin < opponent_id)
SELECT team_id, min(origin) AS component_id,
       count(*) OVER (PARTITION BY component_id) AS component_size
FROM reached
GROUP BY team_id
