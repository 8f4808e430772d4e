WITH measured(model_name, row_count, total) AS (
    SELECT 'stg_tournaments', count(*), sum(count_teams) FROM stg_tournaments
    UNION ALL SELECT 'stg_matches', count(*), sum(home_team_score) FROM stg_matches
    UNION ALL SELECT 'mart_winners', count(*), sum(count_teams) FROM mart_winners
    UNION ALL SELECT 'mart_host_performance', count(*), sum(goals_scored) FROM mart_host_performance
    UNION ALL SELECT 'mart_team_performance', count(*), sum(goals_for) FROM mart_team_performance
    UNION ALL SELECT 'mart_top_scorers', count(*), sum(goals_scored) FROM mart_top_scorers)
SELECT model_name, if(model_name LIKE 'stg%', 'silver', 'gold') AS layer,
       if(layer = 'silver', 'view', 'table') AS stored_as,
       row_count, coalesce(total, 0)::BIGINT AS control_total
FROM measured
