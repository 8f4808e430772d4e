WITH records(table_name, id_value, key_id, record) AS (
    SELECT 'tournaments', tournament_id, key_id, to_json(t) FROM tournaments t
    UNION ALL SELECT 'matches', match_id, key_id, to_json(m) FROM matches m
    UNION ALL SELECT 'players', player_id, key_id, to_json(p) FROM players p
    UNION ALL SELECT 'goals', goal_id, key_id, to_json(g) FROM goals g)
SELECT table_name, id_value, count(*) AS row_count,
       count(DISTINCT json_merge_patch(record, '{"key_id": null}')) AS versions,
       max(key_id) AS latest_key_id
FROM records
WHERE id_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
