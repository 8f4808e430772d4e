WITH lags AS (
    SELECT message_id, epoch_us(max(event_time) OVER (
               ORDER BY received_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
           - epoch_us(event_time) AS microseconds
    FROM (SELECT DISTINCT * FROM goal_feed WHERE event_time IS NOT NULL))
SELECT seconds::BIGINT AS allowed_seconds, count(message_id) AS messages,
       count(*) FILTER (microseconds > seconds::BIGINT * 1000000) AS late_messages,
       late_messages / nullif(messages, 0) AS late_share
FROM unnest([0, 60, 600, 3600, 86400, 604800]) AS allowed(seconds) LEFT JOIN lags ON true
GROUP BY seconds
