"""Call data sources: landing zones, raw CSV content, very large files and Parquet tables."""
