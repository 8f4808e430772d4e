WITH announced AS (
    SELECT match_id, goal_id, side FROM goal_feed
    WHERE kind = 'goal' AND side IN ('home', 'away')
      AND match_id IS NOT NULL AND goal_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, goal_id ORDER BY received_at, message_id) = 1)
SELECT match_id, count(*) FILTER (kind IS NULL AND side = 'home') AS home_goals,
       count(*) FILTER (kind IS NULL AND side = 'away') AS away_goals, count(kind) AS revoked_goals
FROM announced
LEFT JOIN (SELECT DISTINCT match_id, goal_id, kind FROM goal_feed WHERE kind = 'revoke')
     USING (match_id, goal_id)
GROUP BY match_id
