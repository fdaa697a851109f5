WITH counts AS (
    SELECT export_id, count(*) AS calls FROM {{requested_calls}} GROUP BY ALL
)
SELECT
    export_id,
    if(export_name IS NULL, 'invalid', 'ok') AS status,
    export_name,
    CASE WHEN status = 'ok' THEN coalesce(calls, 0) END AS row_count
FROM export_requests
LEFT JOIN {{valid_export_requests}} USING (export_id)
LEFT JOIN counts USING (export_id)
