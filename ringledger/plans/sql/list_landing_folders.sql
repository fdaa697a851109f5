SELECT
    folder,
    count(*) AS file_count,
    count(*) FILTER (is_csv) AS csv_count,
    count(*) FILTER (content IS NULL) AS unreadable_count,
    coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
    max(modified_at) AS last_modified
FROM {{named_files}}
GROUP BY ALL
