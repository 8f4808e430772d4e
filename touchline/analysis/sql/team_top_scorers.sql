WITH tally AS (
    SELECT team_name, player_id, count(*) AS goals_scored,
           (sum(count(*)) OVER (PARTITION BY team_name))::BIGINT AS team_goals
    FROM scored_goals WHERE team_name IS NOT NULL GROUP BY team_name, player_id)
SELECT team_name,
       row_number() OVER (PARTITION BY team_name ORDER BY goals_scored DESC, player_id) AS standing,
       player_id, goals_scored, team_goals, goals_scored / team_goals AS goal_share
FROM tally
WHERE player_id IS NOT NULL
QUALIFY standing <= 3
