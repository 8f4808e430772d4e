WITH cells AS (
    SELECT 'tournaments' AS table_name, to_json(t) AS record FROM tournaments t
    UNION ALL SELECT 'matches', to_json(m) FROM matches m
    UNION ALL SELECT 'players', to_json(p) FROM players p
    UNION ALL SELECT 'goals', to_json(g) FROM goals g),
filled AS (
    SELECT table_name, count(*) AS filled_cells,
           sum(length(cell ->> '$')) FILTER (json_type(cell) = 'VARCHAR') AS characters
    FROM (SELECT table_name, unnest(json_extract(record, '$.*')) AS cell FROM cells)
    WHERE (cell ->> '$') NOT IN (SELECT token FROM missing_values)
    GROUP BY table_name),
sizes AS (SELECT table_name, count(*) AS records FROM cells GROUP BY table_name)
SELECT table_name, table_name || '.csv' AS file_name, coalesce(records, 0) AS row_count,
       width::BIGINT AS column_count, row_count * width - coalesce(filled_cells, 0) AS null_cells,
       coalesce(characters, 0)::BIGINT AS text_chars
FROM (VALUES ('tournaments', 18), ('matches', 17), ('players', 6), ('goals', 12))
     AS widths(table_name, width)
LEFT JOIN sizes USING (table_name)
LEFT JOIN filled USING (table_name)
