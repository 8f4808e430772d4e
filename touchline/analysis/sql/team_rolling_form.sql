SELECT team_name, match_id, match_date, row_number() OVER career AS match_no,
       count(*) FILTER (won) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS form_wins,
       coalesce(sum(scored) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0)::BIGINT
           AS form_goals,
       count(*) FILTER (won) OVER (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS wins_before,
       match_date - lag(match_date) OVER career AS rest_days
FROM current_sides
WHERE match_date IS NOT NULL AND home <> away
WINDOW career AS (PARTITION BY team_name ORDER BY match_date, match_id)
