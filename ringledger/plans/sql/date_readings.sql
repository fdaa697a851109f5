-- Every format that fits a row's date, with the date that it gives.
WITH formats(date_format, pattern) AS (
    VALUES
        ('y-m-d', '\d{4}-\d\d?-\d\d?'),
        ('d/m/y', '\d\d?/\d\d?/\d{4}'),
        ('m/d/y', '\d\d?/\d\d?/\d{4}'),
        ('y/m/d', '\d{4}/\d\d?/\d\d?')
)
SELECT row_id, file_name, date_format, call_date
FROM (
    SELECT *, CASE date_format
        WHEN 'y-m-d' THEN try_strptime(trimmed, '%Y-%m-%d')
        WHEN 'd/m/y' THEN try_strptime(trimmed, '%d/%m/%Y')
        WHEN 'm/d/y' THEN try_strptime(trimmed, '%m/%d/%Y')
        WHEN 'y/m/d' THEN try_strptime(trimmed, '%Y/%m/%d')
    END::DATE AS call_date
    FROM {{trimmed_cells}} JOIN formats ON regexp_full_match(trimmed, pattern)
    WHERE column_name = 'date_appel'
)
WHERE year(call_date) BETWEEN 1678 AND 2261
