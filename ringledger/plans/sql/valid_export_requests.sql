WITH bounded AS (
    SELECT *, lower_bound AS low, if(kind IN ('day', 'week'), lower_bound, upper_bound) AS high
    FROM export_requests
)
SELECT *, CASE
    WHEN kind = 'all' THEN 'all_data.csv'
    WHEN kind IN ('day', 'week') THEN 'export_' || low || '.csv'
    ELSE 'export_' || low || '_' || high || '.csv'
END AS export_name
FROM bounded
WHERE CASE
    WHEN kind IN ('day', 'date_range') THEN
        regexp_full_match(low || ' ' || high, '\d{4}-\d\d-\d\d \d{4}-\d\d-\d\d')
        AND year(try_cast(low AS DATE)) > 0
        AND year(try_cast(high AS DATE)) > 0
    WHEN kind IN ('week', 'week_range') THEN low IS NOT NULL AND high IS NOT NULL
    ELSE kind = 'all'
END
