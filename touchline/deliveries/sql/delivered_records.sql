-- Every record of a required file, with its values by name and its first bad integer.
WITH integers(file_name, names) AS (VALUES
    ('tournaments.csv', ['key_id', 'year', 'host_won', 'count_teams', 'group_stage',
                         'second_group_stage', 'final_round', 'round_of_16', 'quarter_finals',
                         'semi_finals', 'third_place_match', 'final']),
    ('matches.csv', ['key_id', 'home_team_score', 'away_team_score', 'extra_time',
                     'penalty_shootout']),
    ('players.csv', ['key_id']),
    ('goals.csv', ['key_id', 'minute_regulation', 'minute_stoppage', 'own_goal', 'penalty']))
SELECT file_id, delivery_id, file_name, line_no, too_long,
       map_from_entries(list((column_name, value))) AS cell,
       arg_min({'name': column_name, 'text': value}, list_position(names, column_name))
           FILTER (value IS NOT NULL AND NOT is_integer AND NOT too_long) AS bad
FROM delivered_cells JOIN integers USING (file_name)
GROUP BY ALL
