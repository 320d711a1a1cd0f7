SELECT match_id, year(match_date)::INT AS match_year, match_date, competition_id, season_id, matchday,
       match_status, home.team_name AS home_team_name, away.team_name AS away_team_name,
       CASE WHEN match_status = 'FINISHED'
            THEN coalesce(full_time_home, 0) || ':' || coalesce(full_time_away, 0) END AS score,
       referee_primary_name
FROM stored_matches
LEFT JOIN stored_teams home ON home.team_id = home_team_id
LEFT JOIN stored_teams away ON away.team_id = away_team_id
