SELECT table_name,
       (SELECT count(*) FROM csv_files WHERE file_name = table_name || '.csv') AS files,
       count(*) FILTER (NOT too_long AND bad IS NULL) AS loaded_rows,
       count(*) FILTER (too_long OR bad IS NOT NULL) AS rejected_rows
FROM unnest(['tournaments', 'matches', 'players', 'goals']) AS raw(table_name)
LEFT JOIN delivered_records ON file_name = table_name || '.csv'
GROUP BY table_name
