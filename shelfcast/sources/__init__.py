"""Data sources and sinks: CSV feeds, deliveries, Parquet tables and SQL databases."""
