SELECT team_name, opponent, count(*) AS matches_played, count(*) FILTER (won) AS wins,
       count(*) FILTER (result = 'draw') AS draws, count(*) FILTER (lost) AS losses,
       coalesce(sum(scored), 0)::BIGINT AS goals_for,
       coalesce(sum(conceded), 0)::BIGINT AS goals_against
FROM staged_sides
WHERE home <> away
GROUP BY ALL
