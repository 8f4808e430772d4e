-- Holds as long as no id or name that the models use is itself a missing-value token.
SELECT model_name AS object_name, layer, row_count, control_total FROM build_models
UNION ALL SELECT 'tournaments', 'bronze', count(*), NULL FROM tournaments
UNION ALL SELECT 'matches', 'bronze', count(*), NULL FROM matches
UNION ALL SELECT 'players', 'bronze', count(*), NULL FROM players
UNION ALL SELECT 'goals', 'bronze', count(*), NULL FROM goals
