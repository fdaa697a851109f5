WITH dated AS (
    SELECT
        ingest_file AS file_name,
        try_cast(regexp_extract(ingest_file, '^\d{4}-\d\d-\d\d') AS DATE) AS file_day,
        file_day - date_appel::DATE AS days_late
    FROM {{clean_calls}}
)
SELECT
    file_name, file_day,
    count(*) FILTER (days_late = 0) AS on_day_rows,
    count(*) FILTER (days_late > 0) AS late_rows,
    count(*) FILTER (days_late < 0) AS early_rows,
    count(*) FILTER (days_late IS NULL) AS undated_rows,
    max(days_late::INT) FILTER (days_late > 0) AS max_days_late
FROM dated
WHERE year(file_day) > 0
GROUP BY ALL
