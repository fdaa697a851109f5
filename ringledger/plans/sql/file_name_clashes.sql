SELECT
    file_name,
    count(*) AS path_count,
    count(DISTINCT content) AS content_count,
    min(path) AS first_path,
    count(import_id) > 0 AS in_ledger
FROM {{named_files}} LEFT JOIN imported_files USING (file_name)
GROUP BY ALL
HAVING path_count > 1
