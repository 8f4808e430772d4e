WITH totals AS (
    SELECT DISTINCT match_date AS record_date, player_id,
           count(*) OVER (PARTITION BY player_id ORDER BY match_date) AS record_goals
    FROM scored_goals WHERE player_id IS NOT NULL AND match_date IS NOT NULL)
SELECT *, coalesce(max(record_goals) OVER (
              ORDER BY record_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
          0) AS previous_record
FROM totals
QUALIFY record_goals > previous_record
    AND record_goals = max(record_goals) OVER (PARTITION BY record_date)
