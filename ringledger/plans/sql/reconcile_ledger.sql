WITH stored AS (
    SELECT ingest_file AS file_name, count(*) AS calls FROM call_logs GROUP BY ALL
)
SELECT
    file_name,
    coalesce(calls, 0) AS row_count,
    imported_at,
    CASE
        WHEN calls IS NULL THEN 'no_rows' WHEN imported_at IS NULL THEN 'unlogged' ELSE 'loaded'
    END AS state,
    file_name IN (SELECT file_name FROM {{named_files}}) AS in_landing
FROM stored FULL JOIN imported_files USING (file_name)
