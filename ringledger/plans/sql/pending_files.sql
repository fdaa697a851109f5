SELECT file_name, path, modified_at, size_bytes, count(*) OVER same_name AS path_count
FROM {{named_files}} ANTI JOIN imported_files USING (file_name)
WHERE is_csv
WINDOW same_name AS (PARTITION BY file_name)
QUALIFY path = min(path) OVER same_name
