SELECT row_id, column_name, file_name, raw_value, fault
FROM {{number_cells}}
WHERE fault IS NOT NULL
