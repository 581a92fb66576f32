"""Jobs that read and write persisted tables, from ingestion to the full daily pipeline. All are safe to rerun."""
