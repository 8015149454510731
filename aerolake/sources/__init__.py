"""Readers and writers: Parquet source tables, CSV lake files, JSON Lines
documents, dated snapshots and JDBC databases."""
