"""Data sources and sinks: CSV files, catalog tables and Parquet tables in shared storage."""
