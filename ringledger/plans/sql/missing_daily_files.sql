WITH due AS (
    SELECT feed_id, day::DATE AS day, folder || '/' || day::DATE || file_suffix AS path
    FROM (
        SELECT
            *,
            unnest(generate_series(DATE '2026-12-26', DATE '2027-01-04', INTERVAL 1 DAY)) AS day
        FROM feeds
    )
), missed AS (
    SELECT feed_id, day, day - (row_number() OVER (PARTITION BY feed_id ORDER BY day))::INT AS run
    FROM due
    ANTI JOIN landing_files USING (path)
    ANTI JOIN imported_files ON file_name = regexp_extract(path, '[^/]*$')
)
SELECT feed_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS day_count
FROM missed
GROUP BY feed_id, run
