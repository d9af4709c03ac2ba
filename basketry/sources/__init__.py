"""Readers and writers: Parquet tables, landed CSV drop files, CSV export and
table stores (file tables or JDBC)."""
