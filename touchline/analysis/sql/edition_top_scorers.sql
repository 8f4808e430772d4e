WITH leaders AS (
    SELECT tournament_id, player_id, count(*) AS goals_scored,
           count(*) FILTER (penalty = 1) AS penalties
    FROM scored_goals
    WHERE player_id IS NOT NULL
    GROUP BY tournament_id, player_id
    QUALIFY rank() OVER (PARTITION BY tournament_id ORDER BY count(*) DESC) = 1)
SELECT *, count(*) OVER (PARTITION BY tournament_id) AS shared_by FROM leaders
