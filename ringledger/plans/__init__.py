"""Predefined queries, each taking a SparkSession and a directory of Parquet tables.

Plans never modify the input directory. Load plans write to a new warehouse initialized from its
``call_logs`` and ``imported_files`` tables. Export plans write to a new work folder unless an
output directory is given.
"""
