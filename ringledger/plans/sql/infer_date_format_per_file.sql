WITH readings AS {{date_readings}}, chosen AS (
    SELECT DISTINCT ON (file_name) file_name, date_format
    FROM readings
    ORDER BY file_name, row_id, list_position(['y-m-d', 'm/d/y', 'd/m/y', 'y/m/d'], date_format)
)
SELECT row_id, file_name, date_format, call_date
FROM raw_calls
LEFT JOIN chosen USING (file_name)
LEFT JOIN readings USING (row_id, file_name, date_format)
