WITH ends AS (
    SELECT *, sum(length(line) - length(replace(line, '"', ''))) OVER in_file % 2 = 0 AS ends_record
    FROM bulk_lines
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_id)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (ends_record) OVER in_file - ends_record::INT AS record_no
    FROM ends
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_id)
)
SELECT
    file_name,
    record_no,
    min(line_id) AS first_line_id,
    count(*) AS line_count,
    string_agg(line, chr(10) ORDER BY line_id) AS record,
    bool_or(ends_record) AS is_closed
FROM numbered
GROUP BY ALL
