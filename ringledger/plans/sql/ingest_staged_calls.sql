WITH files AS (
    SELECT file_name, count(*) AS calls FROM raw_calls GROUP BY ALL
), faulty AS (
    SELECT file_name, count(*) AS faults FROM {{integer_faults}} GROUP BY ALL
)
SELECT
    file_name,
    CASE
        WHEN import_id IS NOT NULL THEN 'skipped' WHEN faults > 0 THEN 'error' ELSE 'success'
    END AS status,
    CASE WHEN status = 'success' THEN calls END AS row_count,
    CASE WHEN status <> 'skipped' THEN coalesce(faults, 0) END AS fault_count
FROM files LEFT JOIN faulty USING (file_name) LEFT JOIN imported_files USING (file_name)
