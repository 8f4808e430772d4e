SELECT team_name,
       CASE WHEN bool_and(is_after) THEN 'added' WHEN bool_and(NOT is_after) THEN 'removed'
            ELSE 'changed' END AS change_kind,
       sum(weight)::BIGINT AS matches_delta, sum(if(won, weight, 0))::BIGINT AS wins_delta,
       sum(weight * coalesce(scored, 0))::BIGINT AS goals_for_delta,
       sum(weight * coalesce(conceded, 0))::BIGINT AS goals_against_delta
FROM (SELECT *, if(is_after, 1, -1) AS weight FROM sides_before_and_after)
GROUP BY team_name
HAVING [matches_delta, wins_delta, goals_for_delta, goals_against_delta] <> [0, 0, 0, 0]
