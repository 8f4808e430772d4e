-- The latest matches that belong to a men's edition.
SELECT * FROM latest_matches SEMI JOIN stg_tournaments USING (tournament_id)
