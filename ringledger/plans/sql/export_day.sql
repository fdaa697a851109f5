SELECT * FROM call_logs WHERE date_appel::DATE = DATE '2026-12-27'
