-- The outer joins give an empty table one row of nulls, which is not counted.
WITH records(table_name, counted, record) AS (
    SELECT 'tournaments', key_id IS NOT NULL, to_json(t)
    FROM (SELECT 1) LEFT JOIN tournaments t ON true
    UNION ALL
    SELECT 'matches', key_id IS NOT NULL, to_json(m) FROM (SELECT 1) LEFT JOIN matches m ON true
    UNION ALL
    SELECT 'players', key_id IS NOT NULL, to_json(p) FROM (SELECT 1) LEFT JOIN players p ON true
    UNION ALL
    SELECT 'goals', key_id IS NOT NULL, to_json(g) FROM (SELECT 1) LEFT JOIN goals g ON true),
cells AS (
    SELECT table_name, counted, unnest(json_keys(record)) AS column_name,
           unnest(json_extract(record, '$.*')) AS cell
    FROM records),
frequencies AS (
    SELECT table_name, column_name, cell ->> '$' AS text, count(*) FILTER (counted) AS frequency,
           if(json_type(cell) = 'VARCHAR', 0, try_cast(cell AS BIGINT)) AS number
    FROM cells
    GROUP BY table_name, column_name, cell)
SELECT table_name, column_name, sum(frequency)::BIGINT AS row_count,
       sum(if(text IS NULL, frequency, 0))::BIGINT AS null_rows, count(text) AS distinct_values,
       first(text ORDER BY number, text) AS min_value,
       first(text ORDER BY number DESC, text DESC) AS max_value,
       first(text ORDER BY text IS NULL, frequency DESC, number, text) AS top_value,
       max(if(text IS NULL, 0, frequency)) AS top_rows
FROM frequencies
GROUP BY ALL
