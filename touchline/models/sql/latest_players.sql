-- The last statement of every player.
SELECT *,
       CASE WHEN regexp_full_match(birth_date, '\d{4}-\d\d-\d\d') AND birth_date >= '0001'
            THEN try_cast(birth_date AS DATE) END AS born
FROM players
WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY key_id DESC) = 1
