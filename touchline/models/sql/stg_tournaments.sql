-- The men's editions, with present names for host and winner.
SELECT tournament_id, year,
       host_country AS host_country_original,
       regexp_replace(host_country, '^(West|East) Germany$', 'Germany') AS host_country,
       winner AS winner_original,
       regexp_replace(winner, '^(West|East) Germany$', 'Germany') AS winner,
       count_teams
FROM tournaments
WHERE NOT contains(lower(tournament_name), 'women')
