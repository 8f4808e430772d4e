-- The last statement of every match.
SELECT * FROM conformed_matches
WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY key_id DESC) = 1
