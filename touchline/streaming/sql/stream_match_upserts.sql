-- Streaming ends where one merge of all updates does.
SELECT * FROM merge_match_updates
