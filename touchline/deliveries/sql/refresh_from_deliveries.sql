WITH sound AS (
    SELECT file_name, cell, cell['tournament_id'] AS tournament_id FROM delivered_records
    WHERE NOT too_long AND bad IS NULL
      AND delivery_id IN (SELECT delivery_id FROM csv_delivery_audit WHERE loadable))
SELECT m.cell[own || '_team_name'].regexp_replace('^(West|East) Germany$', 'Germany') AS team_name,
       count(*) AS matches_played,
       count(*) FILTER (m.cell['result'] = own || ' team win') AS wins,
       count(*) FILTER (m.cell['result'] = 'draw') AS draws,
       count(*) FILTER (m.cell['result'] = other || ' team win') AS losses,
       sum(m.cell[own || '_team_score']::BIGINT)::BIGINT AS goals_for,
       sum(m.cell[other || '_team_score']::BIGINT)::BIGINT AS goals_against,
       goals_for - goals_against AS goal_difference
FROM sound m JOIN sound t USING (tournament_id),
     (VALUES ('home', 'away'), ('away', 'home')) AS side(own, other)
WHERE m.file_name = 'matches.csv' AND t.file_name = 'tournaments.csv'
  AND NOT contains(lower(t.cell['tournament_name']), 'women')
GROUP BY 1
