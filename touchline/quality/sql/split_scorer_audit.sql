WITH scorer_rows AS (
    SELECT player_id, count(*) AS scored FROM goals JOIN staged_matches USING (match_id)
    WHERE own_goal = 0 AND player_id IS NOT NULL
    GROUP BY player_id, given_name, family_name, player_team_name)
SELECT player_id, count(*) AS scorer_rows, sum(scored)::BIGINT AS goals_scored,
       goals_scored - max(scored) AS goals_elsewhere
FROM scorer_rows
GROUP BY player_id
HAVING count(*) > 1
