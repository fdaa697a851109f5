SELECT
    call_day,
    'export_' || call_day || '.csv' AS export_name,
    count(*) AS row_count,
    count(DISTINCT ingest_file) AS file_count
FROM {{reporting_view}}
WHERE call_day IS NOT NULL
GROUP BY ALL
