-- One row per non-null raw cell. "text" is what cleaning leaves of it before typing.
SELECT
    row_id, file_name, column_name, raw_value,
    regexp_replace(
        raw_value, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
    ) AS trimmed,
    CASE WHEN raw_value NOT IN ('NA', 'NULL') THEN nullif(trimmed, '') END AS text
FROM (
    UNPIVOT raw_calls ON COLUMNS(* EXCLUDE (row_id, file_name, received_at))
    INTO NAME column_name VALUE raw_value
)
