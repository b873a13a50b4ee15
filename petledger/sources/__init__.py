"""Sources and sinks: stored tables, CSV snapshots, the landing area, Parquet/CSV and JDBC output."""
