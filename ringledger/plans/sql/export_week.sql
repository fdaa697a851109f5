SELECT * FROM call_logs WHERE semaine::VARCHAR = '52'
