-- The last statement of every edition.
SELECT *, regexp_replace(winner, '^(West|East) Germany$', 'Germany') AS champion
FROM tournaments
WHERE tournament_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tournament_id ORDER BY key_id DESC) = 1
