SELECT goal_id, match_id, player_id, nullif(given_name, 'not applicable') AS given_name,
       family_name, player_team_name,
       regexp_replace(player_team_name, '^(West|East) Germany$', 'Germany')
           AS player_team_canonical,
       minute_regulation, minute_stoppage, own_goal, penalty
FROM goals SEMI JOIN staged_matches USING (match_id)
