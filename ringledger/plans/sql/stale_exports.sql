SELECT
    export_id,
    count(*) FILTER (imported_at <= requested_at) AS rows_then,
    count(*) FILTER (imported_at > requested_at) AS rows_since,
    count(DISTINCT file_name) FILTER (imported_at > requested_at) AS files_since,
    max(imported_at) AS last_import
FROM {{requested_calls}} JOIN imported_files ON ingest_file = file_name
GROUP BY export_id
HAVING rows_since > 0
