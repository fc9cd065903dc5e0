"""Readers for the ad tables: Parquet folders, JDBC databases and raw ingest."""
