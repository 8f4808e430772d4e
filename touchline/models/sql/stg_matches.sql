SELECT tournament_id, match_id, match_date, stage_name,
       home_team_id, home_team_name, home_team_code, home AS home_team_canonical,
       away_team_id, away_team_name, away_team_code, away AS away_team_canonical,
       home_team_score, away_team_score, result, extra_time, penalty_shootout
FROM staged_matches
