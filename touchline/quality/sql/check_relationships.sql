WITH dangling(table_name, column_name, missing_id) AS (
    SELECT 'matches', 'tournament_id', tournament_id
    FROM matches ANTI JOIN tournaments USING (tournament_id)
    UNION ALL SELECT 'goals', 'match_id', match_id FROM goals ANTI JOIN matches USING (match_id)
    UNION ALL SELECT 'goals', 'player_id', player_id FROM goals ANTI JOIN players USING (player_id))
SELECT *, count(*) AS orphan_rows FROM dangling WHERE missing_id IS NOT NULL GROUP BY ALL
