-- Every record's value under each name of its header, and whether the record is too long.
WITH cells AS (
    SELECT r.* EXCLUDE (fields), len(r.fields) > len(h.fields) AS too_long,
           unnest(h.fields) AS column_name, unnest(r.fields[:len(h.fields)]) AS field
    FROM delivered_lines r JOIN delivered_lines h USING (file_id)
    WHERE h.line_no = 1 AND r.line_no > 1)
SELECT cells.*, if(token IS NULL, field, NULL) AS value,
       regexp_full_match(field, '[+-]?\d+') AND try_cast(field AS BIGINT) IS NOT NULL AS is_integer
FROM cells LEFT JOIN missing_values ON field = token
