WITH winning AS (
    SELECT * FROM usable_updates
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY changed_at DESC, update_id DESC) = 1)
SELECT *, NULL::BIGINT AS last_update_id FROM exported_matches ANTI JOIN winning USING (match_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, change_type, changed_at, received_at), update_id AS last_update_id
FROM winning WHERE change_type = 'upsert'
