-- The last statement of every goal.
SELECT *, regexp_replace(player_team_name, '^(West|East) Germany$', 'Germany') AS team_name
FROM goals
WHERE goal_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY goal_id ORDER BY key_id DESC) = 1
