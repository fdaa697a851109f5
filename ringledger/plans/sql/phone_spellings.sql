WITH calls AS (
    SELECT *, count(*) OVER (PARTITION BY numero_telephone) AS uses
    FROM {{clean_calls}}
    WHERE numero_telephone_clean IS NOT NULL
)
SELECT
    numero_telephone_clean,
    count(*) AS call_count,
    count(DISTINCT numero_telephone) AS spelling_count,
    first(numero_telephone ORDER BY uses DESC, numero_telephone) AS usual_spelling,
    count(DISTINCT ingest_file) AS file_count
FROM calls
GROUP BY ALL
