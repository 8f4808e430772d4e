SELECT table_name, column_name, row_count, null_rows, null_rows = 0 AS passed
FROM column_profile
WHERE table_name || '.' || column_name IN (
    'tournaments.tournament_id', 'tournaments.tournament_name', 'tournaments.year',
    'matches.match_id', 'matches.tournament_id', 'matches.home_team_name', 'matches.away_team_name',
    'players.player_id', 'goals.goal_id', 'goals.match_id', 'goals.player_id')
