SELECT match_id, home_team_score, away_team_score,
       count(*) FILTER (side = 'home') AS home_goals, count(*) FILTER (side = 'away') AS away_goals,
       count(goal_id) - count(side) AS unassigned_goals
FROM latest_matches LEFT JOIN credited_goals USING (match_id)
GROUP BY 1, 2, 3
HAVING home_team_score IS DISTINCT FROM home_goals OR away_team_score IS DISTINCT FROM away_goals
    OR unassigned_goals > 0
