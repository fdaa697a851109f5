SELECT
    column_name,
    trimmed AS marker,
    count(*) AS cell_count,
    count(*) FILTER (text IS NULL) AS null_local,
    count(*) FILTER (trimmed IN (raw_value, '')) AS null_remote
FROM {{trimmed_cells}}
WHERE trimmed IN (
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
)
GROUP BY ALL
