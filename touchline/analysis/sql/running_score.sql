SELECT goal_id, match_id, row_number() OVER clock AS goal_no, side,
       count(*) FILTER (side = 'home') OVER clock AS home_goals,
       count(*) FILTER (side = 'away') OVER clock AS away_goals
FROM credited_goals
WHERE side IS NOT NULL
WINDOW clock AS (
    PARTITION BY match_id ORDER BY minute_regulation, coalesce(minute_stoppage, 0), goal_id)
