WITH timed AS (
    SELECT DISTINCT * FROM goal_feed WHERE goal_id IS NOT NULL AND event_time IS NOT NULL)
SELECT r.message_id AS revoke_message_id, g.message_id AS goal_message_id, r.goal_id, g.player_id,
       (epoch_us(r.event_time) - epoch_us(g.event_time)) // 1000000 AS seconds_to_revoke
FROM timed r
LEFT JOIN timed g ON g.kind = 'goal' AND g.goal_id = r.goal_id
                 AND g.event_time BETWEEN r.event_time - INTERVAL 10 MINUTE AND r.event_time
WHERE r.kind = 'revoke'
