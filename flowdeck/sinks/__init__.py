"""Writers: report tables (Parquet or JDBC), text lines, topics, staging."""
