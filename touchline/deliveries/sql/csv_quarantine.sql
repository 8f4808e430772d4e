SELECT file_id, file_name, if(too_long, 'too_many_fields', 'bad_integer') AS reason,
       bad.name AS column_name, bad.text AS bad_value
FROM delivered_records
WHERE too_long OR bad IS NOT NULL
