SELECT avg(goals_scored) AS avg_scored, avg(goals_conceded) AS avg_conceded
FROM mart_host_performance
