-- What a CSV export gives back: no empty text, and no fractions of a second.
SELECT * REPLACE (
    nullif(ingest_file, '') AS ingest_file,
    date_trunc('second', date_appel) AS date_appel,
    nullif(heure_appel, '') AS heure_appel,
    date_trunc('second', datetime_appel) AS datetime_appel,
    nullif(numero_telephone, '') AS numero_telephone,
    nullif(numero_telephone_clean, '') AS numero_telephone_clean,
    nullif(campagne, '') AS campagne,
    nullif(agent, '') AS agent,
    nullif(commentaire, '') AS commentaire
)
FROM call_logs
