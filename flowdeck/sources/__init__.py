"""Readers: Parquet tables, JSON action logs, text, JDBC and streams."""
