SELECT t.year, t.host_country, if(t.host_country = t.winner, 'YES', 'no') AS host_won_their_wc,
       count(*) AS host_matches,
       sum(scored)::BIGINT AS goals_scored, sum(conceded)::BIGINT AS goals_conceded
FROM staged_sides s
JOIN stg_tournaments t ON t.tournament_id = s.tournament_id AND t.host_country = s.team_name
WHERE at_home OR home IS DISTINCT FROM away
GROUP BY t.year, t.host_country, t.winner
