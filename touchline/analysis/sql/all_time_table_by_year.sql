WITH yearly AS (
    SELECT year, team_name, count(*) AS played, coalesce(sum(scored), 0) AS scored
    FROM staged_sides WHERE year IS NOT NULL AND team_name IS NOT NULL GROUP BY ALL)
SELECT y.year,
       row_number() OVER (PARTITION BY y.year ORDER BY sum(scored) DESC, team_name) AS standing,
       team_name, sum(played)::BIGINT AS matches_played, sum(scored)::BIGINT AS goals_for
FROM (SELECT DISTINCT year FROM yearly) y JOIN yearly ON yearly.year <= y.year
GROUP BY y.year, team_name
QUALIFY standing <= 10
