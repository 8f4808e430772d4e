SELECT team_name, count(*) FILTER (penalty_shootout IS DISTINCT FROM 1) AS ended_in_extra_time,
       count(*) FILTER (penalty_shootout IS DISTINCT FROM 1 AND won) AS won_in_extra_time,
       count(*) FILTER (penalty_shootout = 1) AS shootouts,
       count(*) FILTER (penalty_shootout = 1 AND won) AS shootouts_won
FROM current_sides
WHERE team_name IS NOT NULL AND 1 IN (extra_time, penalty_shootout)
GROUP BY team_name
