-- The latest goals of known matches, with the side that each counts for.
SELECT g.*,
       CASE WHEN own_goal IS NULL OR own_goal NOT IN (0, 1) THEN NULL
            WHEN player_team_id = home_team_id THEN if(own_goal = 0, 'home', 'away')
            WHEN player_team_id = away_team_id THEN if(own_goal = 0, 'away', 'home') END AS side
FROM latest_goals g JOIN latest_matches USING (match_id)
