WITH RECURSIVE shared AS (
    SELECT * EXCLUDE (ingest_file), list(DISTINCT ingest_file) AS files
    FROM call_logs
    WHERE datetime_appel IS NOT NULL AND numero_telephone_clean IS NOT NULL
    GROUP BY ALL
), links AS (
    SELECT DISTINCT one, unnest(files) AS other
    FROM (SELECT unnest(files) AS one, files FROM shared)
), reachable(ingest_file, reached) AS (
    SELECT DISTINCT ingest_file, ingest_file FROM call_logs
    UNION
    SELECT ingest_file, other FROM reachable JOIN links ON reached = one
)
SELECT ingest_file, min(reached) AS group_file, count(*) AS group_size
FROM reachable
GROUP BY ALL
