"""Batch jobs and reports. Each ``*_sql`` module holds the equivalent DuckDB reference queries used in tests."""
