SELECT
    ingest_file,
    array_to_string([
        if(regexp_matches(cell, '[,"\r\n]'), '"' || replace(cell, '"', '""') || '"', cell)
        FOR cell IN list_value(*COLUMNS(*))
    ], ',') AS record
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM {{export_all}})
