-- Every raw match with a parsed date and the present names of its sides.
SELECT * REPLACE (
           CASE WHEN regexp_full_match(match_date, '\d{4}-\d\d-\d\d') AND match_date >= '0001'
                THEN try_cast(match_date AS DATE) END AS match_date),
       regexp_replace(home_team_name, '^(West|East) Germany$', 'Germany') AS home,
       regexp_replace(away_team_name, '^(West|East) Germany$', 'Germany') AS away
FROM matches
