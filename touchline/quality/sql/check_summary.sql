WITH findings(test, table_name, column_name, found) AS (
    SELECT 'not_null', table_name, column_name, null_rows FROM check_not_null WHERE NOT passed
    UNION ALL SELECT 'relationship', table_name, column_name, orphan_rows FROM check_relationships
    UNION ALL
    SELECT 'unique', table_name, regexp_replace(table_name, 'e?s$', '_id'), row_count
    FROM check_unique)
SELECT test, table_name, column_name, sum(found)::BIGINT AS failing_rows FROM findings GROUP BY ALL
