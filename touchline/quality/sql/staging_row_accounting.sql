WITH traced AS (
    SELECT 'matches' AS table_name, 0 AS own_goal,
           EXISTS (SELECT 1 FROM tournaments t WHERE t.tournament_id = m.tournament_id) AS known,
           (SELECT count(*) FROM stg_tournaments t WHERE t.tournament_id = m.tournament_id) AS pairs
    FROM matches m
    UNION ALL
    SELECT 'goals', own_goal, EXISTS (SELECT 1 FROM matches m WHERE m.match_id = g.match_id),
           (SELECT count(*) FROM staged_matches m WHERE m.match_id = g.match_id)
    FROM goals g)
SELECT table_name,
       CASE WHEN NOT known THEN 'orphan' WHEN pairs = 0 THEN 'out_of_scope'
            WHEN own_goal = 1 THEN 'own_goal' WHEN own_goal = 0 THEN 'kept'
            ELSE 'bad_flag' END AS fate,
       count(*) AS raw_rows, sum(if(own_goal = 0, pairs, 0))::BIGINT AS output_rows
FROM traced
GROUP BY 1, 2
