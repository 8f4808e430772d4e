WITH numbered AS (
    SELECT team_name, won, lost,
           row_number() OVER (PARTITION BY team_name ORDER BY match_date, match_id) AS n
    FROM current_sides
    WHERE match_date IS NOT NULL AND home <> away AND (won OR lost OR result = 'draw')),
runs AS (
    SELECT team_name, n, n - max(if(won, 0, n)) OVER career AS winning,
           n - max(if(lost, n, 0)) OVER career AS unbeaten,
           n - max(if(lost, 0, n)) OVER career AS losing
    FROM numbered
    WINDOW career AS (PARTITION BY team_name ORDER BY n))
SELECT team_name, count(*) AS matches_played, max(winning) AS longest_winning,
       max(unbeaten) AS longest_unbeaten, max(losing) AS longest_losing,
       arg_max(unbeaten, n) AS current_unbeaten
FROM runs
GROUP BY team_name
