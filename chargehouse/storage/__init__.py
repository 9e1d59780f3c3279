"""Storage layer: Parquet tables, CSV exports, a JDBC database and the shared scratch directory."""
