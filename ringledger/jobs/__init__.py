"""Entry points for warehouse ingestion and export jobs."""
