SELECT tournament_id, count(key_id) AS matches,
       len(list_distinct(list(home) || list(away))) AS teams,
       sum(coalesce(home_team_score, 0) + coalesce(away_team_score, 0))::BIGINT AS goals,
       count(*) FILTER (extra_time = 1) AS extra_time_matches,
       count(*) FILTER (penalty_shootout = 1) AS shootouts,
       avg(home_team_score + away_team_score) AS goals_per_match,
       max(abs(home_team_score - away_team_score)) AS biggest_margin
FROM (SELECT DISTINCT tournament_id FROM stg_tournaments WHERE tournament_id IS NOT NULL)
LEFT JOIN conformed_matches USING (tournament_id)
GROUP BY tournament_id
