SELECT team_name,
       row_number() OVER (PARTITION BY team_name ORDER BY match_date, match_id, minute_regulation,
                          coalesce(minute_stoppage, 0), goal_id) AS goal_no,
       goal_id, match_id, match_date, player_id
FROM scored_goals
WHERE team_name IS NOT NULL AND match_date IS NOT NULL
QUALIFY goal_no = 1 OR goal_no % 100 = 0
