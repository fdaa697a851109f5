SELECT path, first(path) OVER same_content AS original_path, size_bytes
FROM {{named_files}}
WHERE is_csv AND size_bytes > 0
WINDOW same_content AS (PARTITION BY content ORDER BY modified_at, path)
QUALIFY file_name <> first(file_name) OVER same_content
