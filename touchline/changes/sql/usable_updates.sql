SELECT * FROM match_updates
WHERE match_id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('upsert', 'delete')
