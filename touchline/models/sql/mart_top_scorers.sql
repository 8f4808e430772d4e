SELECT player_id, given_name, family_name, player_team_name AS country, count(*) AS goals_scored
FROM goals JOIN staged_matches USING (match_id)
WHERE own_goal = 0
GROUP BY ALL
ORDER BY goals_scored DESC, player_id, country, family_name, given_name
LIMIT 20
