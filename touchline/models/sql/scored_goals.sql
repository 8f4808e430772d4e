-- The latest goals of current matches, without own goals.
SELECT g.*, tournament_id, match_date
FROM latest_goals g JOIN current_matches USING (match_id)
WHERE own_goal = 0
