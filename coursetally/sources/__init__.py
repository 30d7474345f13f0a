"""Readers and writers for Parquet directories, CSV files, catalog and database tables, and topics."""
