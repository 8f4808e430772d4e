-- The last exported row of every match, with its raw values.
SELECT * EXCLUDE (key_id) FROM matches
WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY key_id DESC) = 1
