SELECT * REPLACE (NULL::VARCHAR AS commentaire)
FROM {{clean_calls}} ANTI JOIN {{integer_faults}} USING (row_id)
