SELECT
    calls.date_appel::DATE AS call_day,
    count(*) AS row_count,
    max(datetime_appel) AS last_call,
    max(received_at) AS last_received
FROM {{clean_calls}} AS calls JOIN raw_calls USING (row_id)
WHERE calls.date_appel IS NOT NULL
GROUP BY ALL
