-- Streaming ends where the batch build does.
SELECT * FROM mart_team_performance
