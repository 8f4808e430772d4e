SELECT scope, if(at_home, home, away) AS team_name, count(*) AS matches_played,
       count(*) FILTER (result = if(at_home, 'home team win', 'away team win')) AS wins,
       count(*) FILTER (result = 'draw') AS draws,
       count(*) FILTER (result = if(at_home, 'away team win', 'home team win')) AS losses,
       sum(if(at_home, home_team_score, away_team_score))::BIGINT AS goals_for,
       sum(if(at_home, away_team_score, home_team_score))::BIGINT AS goals_against,
       goals_for - goals_against AS goal_difference
FROM conformed_matches
JOIN (SELECT tournament_id,
             unnest(['all', if(contains(lower(tournament_name), 'women'), 'women', 'men')]) AS scope
      FROM tournaments WHERE tournament_name IS NOT NULL) USING (tournament_id),
     unnest([true, false]) AS side(at_home)
GROUP BY 1, 2
