WITH lines AS (
    SELECT tournament_id, stage_name, group_name, team_name, count(*) AS matches_played,
           sum(CASE WHEN won THEN 3 WHEN result = 'draw' THEN 1 ELSE 0 END)::BIGINT AS points,
           coalesce(sum(scored), 0)::BIGINT AS goals_for,
           coalesce(sum(conceded), 0)::BIGINT AS goals_against
    FROM current_sides
    WHERE team_name IS NOT NULL
      AND stage_name IN ('group stage', 'second group stage', 'final round', 'league')
    GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY tournament_id, stage_name, group_name
                       ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC)
          AS standing
FROM lines
