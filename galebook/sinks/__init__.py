"""Output sinks: Parquet tables with atomic commits, and relational databases."""
