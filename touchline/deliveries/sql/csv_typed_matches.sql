SELECT file_id, cell['key_id']::BIGINT AS key_id, cell['tournament_id'] AS tournament_id,
       cell['match_id'] AS match_id, cell['match_date'] AS match_date,
       cell['stage_name'] AS stage_name, cell['group_name'] AS group_name,
       cell['home_team_id'] AS home_team_id, cell['home_team_name'] AS home_team_name,
       cell['home_team_code'] AS home_team_code,
       cell['away_team_id'] AS away_team_id, cell['away_team_name'] AS away_team_name,
       cell['away_team_code'] AS away_team_code,
       cell['home_team_score']::BIGINT AS home_team_score,
       cell['away_team_score']::BIGINT AS away_team_score,
       cell['result'] AS result, cell['extra_time']::BIGINT AS extra_time,
       cell['penalty_shootout']::BIGINT AS penalty_shootout
FROM delivered_records
WHERE file_name = 'matches.csv' AND NOT too_long AND bad IS NULL
