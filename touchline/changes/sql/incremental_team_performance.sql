SELECT team_name, count(*) AS matches_played, count(*) FILTER (won) AS wins,
       count(*) FILTER (result = 'draw') AS draws, count(*) FILTER (lost) AS losses,
       sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
       goals_for - goals_against AS goal_difference
FROM sides_before_and_after
WHERE is_after
GROUP BY team_name
