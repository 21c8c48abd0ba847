"""Readers for raw files and Parquet datasets, and the typed views used as job inputs."""
