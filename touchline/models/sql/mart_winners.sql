SELECT * EXCLUDE (tournament_id, host_country_original, winner_original) FROM stg_tournaments
