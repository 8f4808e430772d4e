SELECT match_id, if(home_team_score > away_team_score, home, away) AS winner,
       max(sign(home_team_score - away_team_score) * (away_goals - home_goals)) AS max_deficit,
       greatest(home_team_score, away_team_score) AS winner_score,
       least(home_team_score, away_team_score) AS loser_score
FROM latest_matches JOIN running_score USING (match_id)
GROUP BY match_id, home, away, home_team_score, away_team_score
HAVING max(home_goals) = home_team_score AND max(away_goals) = away_team_score AND max_deficit > 0
