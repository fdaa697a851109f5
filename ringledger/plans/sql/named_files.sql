-- The landing zone, with what each path says.
SELECT
    *,
    regexp_extract(path, '[^/]*$') AS file_name,
    regexp_replace(path, '/?[^/]*$', '') AS folder,
    regexp_matches(path, '\.[cC][sS][vV]$') AS is_csv,
    octet_length(content) AS size_bytes
FROM landing_files
