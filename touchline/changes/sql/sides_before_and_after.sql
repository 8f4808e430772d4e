-- Both sides of every men's match, before the updates and after them.
WITH states AS (
    SELECT *, false AS is_after FROM exported_matches
    UNION ALL BY NAME
    SELECT *, true AS is_after FROM merge_match_updates)
SELECT is_after, result,
       regexp_replace(if(at_home, home_team_name, away_team_name),
           '^(West|East) Germany$', 'Germany') AS team_name,
       if(at_home, home_team_score, away_team_score) AS scored,
       if(at_home, away_team_score, home_team_score) AS conceded,
       result = if(at_home, 'home team win', 'away team win') AS won,
       result = if(at_home, 'away team win', 'home team win') AS lost
FROM states SEMI JOIN stg_tournaments USING (tournament_id), unnest([true, false]) AS side(at_home)
