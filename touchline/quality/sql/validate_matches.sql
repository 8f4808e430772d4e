SELECT DISTINCT key_id, match_id,
       CASE WHEN match_id IS NULL THEN 'missing_id'
            WHEN key_id < max(key_id) OVER (PARTITION BY match_id) THEN 'superseded'
            WHEN NOT EXISTS (SELECT 1 FROM tournaments t WHERE t.tournament_id = m.tournament_id)
                THEN 'unknown_tournament'
            WHEN match_date IS NULL THEN 'bad_date'
            WHEN home IS NULL OR away IS NULL OR home_team_name = away_team_name THEN 'bad_team'
            WHEN coalesce(home_team_score, -1) < 0 OR coalesce(away_team_score, -1) < 0
                THEN 'bad_score'
            WHEN coalesce(result, '') NOT IN ('home team win', 'away team win', 'draw')
                THEN 'bad_result'
            WHEN home_team_score > away_team_score AND result = 'home team win'
              OR home_team_score < away_team_score AND result = 'away team win'
              OR home_team_score = away_team_score AND (result = 'draw' OR penalty_shootout = 1)
                THEN 'ok'
            ELSE 'result_conflict' END AS verdict
FROM conformed_matches m
