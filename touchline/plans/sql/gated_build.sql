WITH t AS (
    SELECT *, CASE WHEN tournament_id IS NULL OR tournament_name IS NULL OR year IS NULL
                       THEN 'null_key'
                   WHEN row_number() OVER (PARTITION BY tournament_id ORDER BY key_id DESC) > 1
                       THEN 'duplicate'
                   ELSE 'kept' END AS outcome
    FROM tournaments),
p AS (
    SELECT *, CASE WHEN player_id IS NULL THEN 'null_key'
                   WHEN row_number() OVER (PARTITION BY player_id ORDER BY key_id DESC) > 1
                       THEN 'duplicate'
                   ELSE 'kept' END AS outcome
    FROM players),
m AS (
    SELECT *, CASE WHEN match_id || tournament_id || home || away IS NULL THEN 'null_key'
                   WHEN row_number() OVER (PARTITION BY match_id ORDER BY key_id DESC) > 1
                       THEN 'duplicate'
                   WHEN tournament_id NOT IN (SELECT tournament_id FROM t WHERE t.outcome = 'kept')
                       THEN 'orphan'
                   ELSE 'kept' END AS outcome
    FROM conformed_matches),
g AS (
    SELECT *, CASE WHEN goal_id || match_id || player_id IS NULL THEN 'null_key'
                   WHEN row_number() OVER (PARTITION BY goal_id ORDER BY key_id DESC) > 1
                       THEN 'duplicate'
                   WHEN match_id NOT IN (SELECT match_id FROM m WHERE m.outcome = 'kept')
                     OR player_id NOT IN (SELECT player_id FROM p WHERE p.outcome = 'kept')
                       THEN 'orphan'
                   ELSE 'kept' END AS outcome
    FROM goals),
mens AS (
    SELECT tournament_id, year, count_teams,
           if(host_country IN ('West Germany', 'East Germany'), 'Germany', host_country) AS host,
           if(winner IN ('West Germany', 'East Germany'), 'Germany', winner) AS champion
    FROM t WHERE outcome = 'kept' AND NOT contains(lower(tournament_name), 'women')),
played AS (SELECT * FROM m JOIN mens USING (tournament_id) WHERE outcome = 'kept'),
published(mart, figure) AS (
    SELECT 'mart_winners', count_teams FROM mens
    UNION ALL
    SELECT 'mart_host_performance', sum(if(host = home, home_team_score, away_team_score))
    FROM played WHERE host IN (home, away) GROUP BY year, host, champion
    UNION ALL
    SELECT 'mart_team_performance', sum(if(at_home, home_team_score, away_team_score))
    FROM played, unnest([true, false]) AS side(at_home) GROUP BY if(at_home, home, away)
    UNION ALL
    (SELECT 'mart_top_scorers', count(*)
     FROM g JOIN played USING (match_id) WHERE g.outcome = 'kept' AND own_goal = 0
     GROUP BY player_id, given_name, family_name, player_team_name ORDER BY 2 DESC LIMIT 20))
SELECT object_name, 'published' AS outcome, count(mart) AS row_count,
       coalesce(sum(figure), 0)::BIGINT AS control_total
FROM unnest(['mart_winners', 'mart_host_performance', 'mart_team_performance', 'mart_top_scorers'])
    AS marts(object_name)
LEFT JOIN published ON mart = object_name
GROUP BY object_name
UNION ALL SELECT 'tournaments', outcome, count(*), NULL FROM t GROUP BY outcome
UNION ALL SELECT 'matches', outcome, count(*), NULL FROM m GROUP BY outcome
UNION ALL SELECT 'players', outcome, count(*), NULL FROM p GROUP BY outcome
UNION ALL SELECT 'goals', outcome, count(*), NULL FROM g GROUP BY outcome
