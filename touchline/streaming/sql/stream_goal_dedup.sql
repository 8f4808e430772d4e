SELECT goal_id, message_id, match_id, side, player_id, event_time, received_at
FROM goal_feed
WHERE kind = 'goal' AND goal_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY goal_id ORDER BY received_at, message_id) = 1
