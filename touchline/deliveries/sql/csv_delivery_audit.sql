WITH wanted AS (
    SELECT DISTINCT delivery_id,
           unnest(['tournaments.csv', 'matches.csv', 'players.csv', 'goals.csv']) AS file_name
    FROM csv_files),
counted AS (SELECT file_id, count(*) - 1 AS record_count FROM delivered_lines GROUP BY file_id)
SELECT delivery_id, file_name,
       CASE WHEN file_id IS NULL THEN 'missing' WHEN record_count IS NULL THEN 'empty'
            ELSE 'present' END AS status,
       record_count, count(record_count) OVER (PARTITION BY delivery_id) = 4 AS loadable
FROM wanted LEFT JOIN csv_files USING (delivery_id, file_name) LEFT JOIN counted USING (file_id)
