WITH texts AS (
    PIVOT {{trimmed_cells}}
    ON column_name IN ('heure_appel', 'numero_telephone', 'campagne', 'agent', 'commentaire')
    USING first(text) GROUP BY row_id
), numbers AS (
    PIVOT {{number_cells}}
    ON column_name IN (
        'duree_appel', 'duree_prise_en_charge', 'duree_post_travail_agent',
        'indice', 'raccrochage', 'numero_court'
    )
    USING first(number) GROUP BY row_id
), dates AS (
    SELECT row_id, call_date FROM {{date_readings}} WHERE date_format = 'y-m-d'
)
SELECT
    row_id,
    file_name AS ingest_file,
    call_date::TIMESTAMP AS date_appel,
    heure_appel,
    CASE WHEN regexp_full_match(heure_appel, '([01]?\d|2[0-3])(:[0-5]?\d){1,2}')
        THEN call_date + try_strptime(heure_appel, ['%H:%M:%S', '%H:%M'])::TIME
    END AS datetime_appel,
    week(call_date)::INT AS semaine,
    numbers.* EXCLUDE (row_id),
    numero_telephone,
    nullif(regexp_replace(numero_telephone, '\P{Nd}', '', 'g'), '') AS numero_telephone_clean,
    campagne, agent, commentaire
FROM (SELECT row_id, file_name FROM raw_calls)
LEFT JOIN texts USING (row_id)
LEFT JOIN numbers USING (row_id)
LEFT JOIN dates USING (row_id)
