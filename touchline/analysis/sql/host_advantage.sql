SELECT team_name, count(*) FILTER (hosting) AS host_matches,
       count(*) FILTER (NOT hosting) AS visitor_matches,
       count(*) FILTER (hosting AND won) / host_matches AS host_win_rate,
       count(*) FILTER (NOT hosting AND won) / visitor_matches AS visitor_win_rate,
       sum(scored - conceded) FILTER (hosting) / host_matches AS host_margin,
       sum(scored - conceded) FILTER (NOT hosting) / visitor_matches AS visitor_margin
FROM (SELECT *, team_name IS NOT DISTINCT FROM host_country AS hosting FROM staged_sides)
WHERE team_name IS NOT NULL AND scored IS NOT NULL AND conceded IS NOT NULL
GROUP BY team_name
HAVING host_matches > 0 AND visitor_matches > 0
