"""Jobs that ingest raw JSON pages and CSV releases into a Parquet data lake."""
