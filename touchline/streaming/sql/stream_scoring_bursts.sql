WITH paced AS (
    SELECT match_id, goal_id, event_time,
           event_time > lag(event_time) OVER (PARTITION BY match_id ORDER BY event_time)
               + INTERVAL 10 MINUTE AS after_pause
    FROM goal_feed
    WHERE kind = 'goal' AND match_id IS NOT NULL AND goal_id IS NOT NULL
      AND event_time IS NOT NULL),
spells AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY match_id ORDER BY event_time) AS spell
    FROM paced)
SELECT match_id, min(event_time) AS burst_start, max(event_time) AS burst_end,
       count(DISTINCT goal_id) AS goals
FROM spells
GROUP BY match_id, spell
HAVING count(DISTINCT goal_id) >= 3
