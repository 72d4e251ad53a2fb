"""Output sinks: Parquet tables, CSV exports and relational databases."""
