SELECT
    date_appel::DATE AS call_day,
    numero_court,
    count(*) AS call_count,
    count(DISTINCT numero_telephone_clean) AS caller_count,
    avg(COLUMNS('^duree_.*')) AS 'mean_\0'
FROM {{clean_calls}}
WHERE date_appel IS NOT NULL
GROUP BY ALL
