WITH RECURSIVE renamings AS (
    SELECT former_name, arg_max(successor_name, alias_id) AS successor_name
    FROM team_aliases WHERE former_name <> successor_name GROUP BY former_name),
reached(origin, name) AS (
    SELECT * FROM renamings
    UNION
    SELECT origin, successor_name FROM reached JOIN renamings ON name = former_name),
ends AS (SELECT * FROM reached ANTI JOIN renamings ON name = former_name),
named AS (SELECT *, if(at_home, home_team_name, away_team_name) AS raw_name FROM staged_sides)
SELECT coalesce(name, raw_name) AS team_name, count(*) AS matches_played,
       count(*) FILTER (won) AS wins, count(*) FILTER (result = 'draw') AS draws,
       count(*) FILTER (lost) AS losses,
       sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
       goals_for - goals_against AS goal_difference, count(DISTINCT raw_name) AS names_merged
FROM named LEFT JOIN ends ON raw_name = origin
GROUP BY 1
