SELECT year(match_date) // 10 * 10 AS decade, (minute_regulation + 14) // 15 * 15 AS up_to_minute,
       count(*) AS goals, count(*) FILTER (minute_stoppage > 0) AS in_stoppage_time,
       count(*) FILTER (penalty = 1) AS penalties, count(*) FILTER (own_goal = 1) AS own_goals,
       count(*) / sum(count(*)) OVER (PARTITION BY decade) AS share_of_decade
FROM latest_goals JOIN latest_matches USING (match_id)
WHERE match_date IS NOT NULL AND minute_regulation BETWEEN 1 AND 120
GROUP BY 1, 2
