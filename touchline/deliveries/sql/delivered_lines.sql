-- The fields of every record of every file. The header is line 1.
WITH split AS (
    SELECT file_id, delivery_id, file_name,
           [line FOR line IN regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\n])+')
            IF line <> chr(13)] AS lines
    FROM csv_files),
numbered AS (
    SELECT * EXCLUDE (lines), regexp_replace(unnest(lines), '\r$', '') AS line,
           generate_subscripts(lines, 1) AS line_no
    FROM split)
SELECT * EXCLUDE (line),
       [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1)] AS fields
FROM numbered
