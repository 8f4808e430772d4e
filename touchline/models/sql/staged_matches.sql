-- Every pair of a match and a listing of its men's edition.
SELECT * FROM conformed_matches JOIN stg_tournaments USING (tournament_id)
