WITH typed AS (
    UNPIVOT (
        SELECT
            row_id,
            ingest_file,
            COLUMNS('^(date_appel|duree_.*|indice|raccrochage|numero_court)$') IS NOT NULL AS '\1',
            datetime_appel IS NOT NULL AS heure_appel,
            numero_telephone_clean IS NOT NULL AS numero_telephone
        FROM {{clean_calls}}
    ) ON COLUMNS(* EXCLUDE (row_id, ingest_file)) INTO NAME column_name VALUE is_kept
)
SELECT
    ingest_file AS file_name,
    column_name,
    count(*) - count(text) AS missing_count,
    count(text) FILTER (is_kept) AS kept_count,
    count(text) FILTER (NOT is_kept) AS lost_count,
    min(text) FILTER (NOT is_kept) AS lost_example
FROM typed LEFT JOIN {{trimmed_cells}} USING (row_id, column_name)
GROUP BY ingest_file, column_name
