WITH appearances AS (
    SELECT unnest([home_team_id, away_team_id]) AS team_id,
           unnest([home_team_name, away_team_name]) AS team_name, match_date
    FROM conformed_matches)
SELECT team_id, team_name, count(*) AS appearances,
       min(match_date) AS first_date, max(match_date) AS last_date,
       row_number() OVER (PARTITION BY team_id ORDER BY count(*) DESC, team_name) = 1 AS is_main
FROM appearances
WHERE team_id IS NOT NULL AND team_name IS NOT NULL
GROUP BY team_id, team_name
