WITH won AS (
    SELECT winner, year, year - max(year) OVER (
               PARTITION BY winner ORDER BY year RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS gap
    FROM stg_tournaments WHERE winner IS NOT NULL AND year IS NOT NULL)
SELECT winner AS country, count(*) AS titles, count(DISTINCT year) AS title_years,
       min(year) AS first_year, max(year) AS last_year, max(gap) AS longest_gap,
       first(year ORDER BY gap DESC, year) FILTER (gap IS NOT NULL) AS gap_ended
FROM won
GROUP BY winner
