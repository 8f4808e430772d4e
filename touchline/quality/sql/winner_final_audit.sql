SELECT t.tournament_id, champion AS declared_winner, count(match_id) AS finals,
       if(finals = 1,
          min(CASE result WHEN 'home team win' THEN home WHEN 'away team win' THEN away END),
          NULL) AS final_winner,
       CASE WHEN finals = 0 THEN 'no_final'
            WHEN champion IS NULL OR final_winner IS NULL THEN 'unknown'
            WHEN champion = final_winner THEN 'agrees' ELSE 'differs' END AS status
FROM latest_tournaments t
LEFT JOIN latest_matches m ON m.tournament_id = t.tournament_id AND stage_name = 'final'
GROUP BY 1, 2
