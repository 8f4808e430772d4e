WITH played AS (
    SELECT player_id, match_id, tournament_id, match_date, penalty, own_goal,
           count(*) FILTER (own_goal = 0) OVER (PARTITION BY player_id, match_id) AS in_match
    FROM latest_goals JOIN latest_matches USING (match_id))
SELECT player_id, family_name, count(*) FILTER (own_goal = 0) AS goals_scored,
       count(*) FILTER (own_goal = 0 AND penalty = 1) AS penalties,
       count(*) FILTER (own_goal = 1) AS own_goals,
       count(DISTINCT tournament_id) FILTER (own_goal = 0) AS scoring_editions,
       count(DISTINCT match_id) FILTER (in_match >= 3) AS hat_tricks,
       min(match_date) FILTER (own_goal = 0) AS first_goal_date,
       max(match_date) FILTER (own_goal = 0) AS last_goal_date
FROM latest_players LEFT JOIN played USING (player_id)
GROUP BY ALL
