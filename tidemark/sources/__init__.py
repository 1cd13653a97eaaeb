"""Readers for landed sources: Parquet tables, API pages, CSV parts and JDBC."""
