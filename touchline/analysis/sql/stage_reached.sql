WITH entries AS (
    SELECT team_name,
           CASE WHEN bool_or(stage_name = 'final') THEN 2
                WHEN bool_or(stage_name IN ('semi-finals', 'third-place match')) THEN 4
                WHEN bool_or(stage_name = 'quarter-finals') THEN 8
                WHEN bool_or(stage_name = 'round of 16') THEN 16 END AS among_last
    FROM staged_sides WHERE team_name IS NOT NULL GROUP BY tournament_id, team_name)
SELECT team_name, count(*) AS editions, count(*) FILTER (among_last = 2) AS finals,
       count(*) FILTER (among_last = 4) AS semi_finals,
       count(*) FILTER (among_last = 8) AS quarter_finals,
       count(*) FILTER (among_last = 16) AS round_of_16,
       count(*) FILTER (among_last IS NULL) AS earlier
FROM entries
GROUP BY team_name
