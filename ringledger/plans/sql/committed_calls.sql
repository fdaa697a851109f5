SELECT call_logs.*, imported_at FROM call_logs JOIN imported_files ON ingest_file = file_name
