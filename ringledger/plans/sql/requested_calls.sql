-- Each valid export request with each call that it selects.
SELECT export_id, requested_at, ingest_file
FROM {{valid_export_requests}} JOIN {{reporting_view}} ON CASE
    WHEN kind IN ('day', 'date_range')
        THEN call_day BETWEEN try_cast(low AS DATE) AND try_cast(high AS DATE)
    WHEN kind IN ('week', 'week_range') THEN week_text BETWEEN low AND high
    ELSE true
END
