SELECT
    * EXCLUDE (ingest_file),
    count(*) AS copies,
    count(DISTINCT ingest_file) AS file_count,
    min(ingest_file) AS first_file
FROM call_logs
GROUP BY ALL
HAVING copies > 1
