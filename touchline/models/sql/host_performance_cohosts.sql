WITH hosts AS (
    SELECT DISTINCT tournament_id, year, champion, contains(host_country, ',') AS co_hosted,
           regexp_replace(trim(piece, ' '), '^(West|East) Germany$', 'Germany') AS host
    FROM latest_tournaments, unnest(string_split(host_country, ',')) AS pieces(piece)
    WHERE NOT contains(lower(tournament_name), 'women'))
SELECT tournament_id, host AS host_country, year, co_hosted,
       if(host = champion, 'YES', 'no') AS host_won_their_wc, count(*) AS host_matches,
       sum(if(home = host, home_team_score, away_team_score))::BIGINT AS goals_scored,
       sum(if(home = host, away_team_score, home_team_score))::BIGINT AS goals_conceded
FROM hosts JOIN conformed_matches USING (tournament_id)
WHERE host = home OR host = away
GROUP BY ALL
