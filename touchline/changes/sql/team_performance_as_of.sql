WITH held AS (
    SELECT * FROM match_version_history
    WHERE coalesce(valid_from <= TIMESTAMP '2026-02-01', true)
      AND coalesce(valid_to > TIMESTAMP '2026-02-01', true)
      AND tournament_id IN (SELECT tournament_id FROM stg_tournaments)),
named AS (
    SELECT *, if(at_home, home_team_name, away_team_name) AS name
    FROM held, unnest([true, false]) AS side(at_home))
SELECT if(name IN ('West Germany', 'East Germany'), 'Germany', name) AS team_name,
       count(*) AS matches_played,
       count(*) FILTER (result = if(at_home, 'home team win', 'away team win')) AS wins,
       count(*) FILTER (result = 'draw') AS draws,
       count(*) FILTER (result = if(at_home, 'away team win', 'home team win')) AS losses,
       sum(if(at_home, home_team_score, away_team_score))::BIGINT AS goals_for,
       sum(if(at_home, away_team_score, home_team_score))::BIGINT AS goals_against,
       goals_for - goals_against AS goal_difference
FROM named
GROUP BY team_name
