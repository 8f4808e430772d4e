WITH per_file AS (
    SELECT file_name, column_name, count(*) AS records, count(*) - count(value) AS null_values,
           CASE WHEN count(value) = 0 THEN 'double'
                WHEN count(*) FILTER (is_integer) = count(value) THEN 'bigint'
                WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                    THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM delivered_cells
    WHERE file_name LIKE '%.csv' AND NOT too_long
    GROUP BY file_id, file_name, column_name)
SELECT file_name, column_name, inferred_type, count(*) AS files,
       sum(records)::BIGINT AS records, sum(null_values)::BIGINT AS null_values
FROM per_file
GROUP BY ALL
