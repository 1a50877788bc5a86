"""Readers and writers: CSV files, archives, the exchange, and feature tables in Parquet or a database."""
