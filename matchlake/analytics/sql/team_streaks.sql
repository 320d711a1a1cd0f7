WITH ${stored_results},
careers AS (
    SELECT team_id, string_agg(outcome, '' ORDER BY match_date, match_id) AS career,
           list(match_date ORDER BY match_date, match_id) AS dates
    FROM sides
    GROUP BY team_id),
longest AS (
    SELECT *, list_max([len(run) FOR run IN regexp_split_to_array(career, '[DL]')]) AS longest_wins,
           list_max([len(run) FOR run IN regexp_split_to_array(career, 'L')]) AS longest_unbeaten,
           list_max([len(run) FOR run IN regexp_split_to_array(career, '[WD]')]) AS longest_losses
    FROM careers)
SELECT team_id, longest_wins, longest_unbeaten, longest_losses,
       CASE WHEN longest_unbeaten > 0
            THEN dates[instr(replace(career, 'D', 'W'), repeat('W', longest_unbeaten))]
       END AS unbeaten_from,
       career[-1] AS current_outcome, len(career) - len(rtrim(career, career[-1])) AS current_length
FROM longest
