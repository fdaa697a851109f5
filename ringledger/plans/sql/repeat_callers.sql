WITH calls AS (
    SELECT DISTINCT numero_telephone_clean, datetime_appel
    FROM call_logs
    WHERE numero_telephone_clean IS NOT NULL AND datetime_appel IS NOT NULL
), followed AS (
    SELECT *, lag(datetime_appel) OVER (
        PARTITION BY numero_telephone_clean ORDER BY datetime_appel
    ) AS previous_call
    FROM calls
)
SELECT
    numero_telephone_clean,
    count(*) AS call_count,
    count(*) FILTER (datetime_appel <= previous_call + INTERVAL 24 HOUR) AS repeat_count,
    min(datetime_appel) AS first_call,
    max(datetime_appel) AS last_call
FROM followed
GROUP BY ALL
HAVING repeat_count > 0
