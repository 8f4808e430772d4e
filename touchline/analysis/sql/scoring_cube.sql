SELECT ['decade_stage', 'decade', 'stage', 'total'][grouping(decade, stage_name) + 1] AS grain,
       decade, stage_name, count(*) AS matches,
       count(*) FILTER (result = 'home team win') AS home_wins,
       count(*) FILTER (result = 'draw') AS draws,
       count(*) FILTER (result = 'away team win') AS away_wins,
       count(*) FILTER (penalty_shootout = 1) AS shootouts,
       avg(home_team_score + away_team_score) AS goals_per_match
FROM (SELECT *, floor(year / 10)::BIGINT * 10 AS decade FROM staged_matches)
GROUP BY CUBE (decade, stage_name)
HAVING count(*) > 0
