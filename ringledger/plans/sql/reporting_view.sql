SELECT
    *,
    date_appel::DATE AS call_day,
    isoyear(date_appel)::INT AS iso_year,
    semaine::VARCHAR AS week_text
FROM call_logs
