SELECT * FROM call_logs WHERE date_appel::DATE BETWEEN DATE '2025-12-15' AND DATE '2026-03-31'
