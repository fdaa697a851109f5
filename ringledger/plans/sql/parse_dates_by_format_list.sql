SELECT
    row_id, call_date, date_format,
    isoyear(call_date)::INT AS iso_year,
    week(call_date)::INT AS semaine
FROM raw_calls LEFT JOIN {{date_readings}} USING (row_id)
QUALIFY row_number() OVER (
    PARTITION BY row_id ORDER BY list_position(['y-m-d', 'd/m/y', 'm/d/y', 'y/m/d'], date_format)
) = 1
