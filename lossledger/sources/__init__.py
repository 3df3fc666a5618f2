"""Data sources and sinks: CSV input and output, Parquet tables and the store."""
