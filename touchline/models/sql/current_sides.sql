-- Every current match from each of its two sides.
SELECT *,
       if(at_home, home, away) AS team_name,
       if(at_home, home_team_score, away_team_score) AS scored,
       if(at_home, away_team_score, home_team_score) AS conceded,
       result = if(at_home, 'home team win', 'away team win') AS won,
       result = if(at_home, 'away team win', 'home team win') AS lost
FROM current_matches, unnest([true, false]) AS side(at_home)
