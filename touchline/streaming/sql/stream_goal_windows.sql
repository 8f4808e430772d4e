SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(minutes) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       count(*) FILTER (kind = 'goal') AS announcements,
       count(*) FILTER (kind = 'revoke') AS revokes
FROM (SELECT DISTINCT * FROM goal_feed), unnest([0, 15, 30, 45]) AS earlier(minutes)
WHERE event_time IS NOT NULL AND kind IN ('goal', 'revoke')
GROUP BY 1
