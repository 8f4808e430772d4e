SELECT * FROM mart_team_performance ORDER BY goal_difference DESC NULLS LAST, team_name LIMIT 5
