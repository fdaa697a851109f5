SELECT * FROM call_logs WHERE semaine::VARCHAR BETWEEN '1' AND '2'
