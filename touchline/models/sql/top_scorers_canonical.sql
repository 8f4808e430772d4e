WITH leaders AS (
    SELECT player_id, player_team_canonical AS country, count(*) AS goals_scored
    FROM stg_goals
    WHERE own_goal = 0 AND player_id IS NOT NULL
    GROUP BY ALL
    ORDER BY goals_scored DESC, player_id, country
    LIMIT 20)
SELECT player_id, nullif(given_name, 'not applicable') AS given_name, family_name, country,
       goals_scored
FROM leaders LEFT JOIN latest_players USING (player_id)
