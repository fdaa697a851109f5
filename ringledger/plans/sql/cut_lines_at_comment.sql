WITH headers AS (
    SELECT
        file_name,
        list_position(string_split(arg_min(line, line_id), ','), 'COMMENTAIRE') - 1 AS kept
    FROM bulk_lines
    GROUP BY ALL
), split AS (
    SELECT *, string_split(line, ',') AS pieces, coalesce(len(pieces) > kept, false) AS was_cut
    FROM bulk_lines JOIN headers USING (file_name)
)
SELECT
    line_id,
    file_name,
    if(was_cut, coalesce(array_to_string(pieces[1:kept], ','), ''), line) AS cut_line,
    was_cut
FROM split
