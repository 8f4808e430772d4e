WITH events AS (
    SELECT *, 'upsert' AS change_type FROM exported_matches
    UNION ALL BY NAME
    SELECT * FROM usable_updates
    QUALIFY row_number() OVER (PARTITION BY match_id, changed_at ORDER BY update_id DESC) = 1),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY match_id ORDER BY changed_at NULLS FIRST) AS ends
    FROM events)
SELECT match_id,
       row_number() OVER (PARTITION BY match_id ORDER BY changed_at NULLS FIRST) AS version_no,
       tournament_id, match_date, home_team_name, away_team_name, home_team_score, away_team_score,
       result, changed_at AS valid_from, ends AS valid_to, ends IS NULL AS is_current
FROM periods
WHERE change_type = 'upsert'
