"""Sources and sinks: Parquet datasets, JDBC tables, CSV text."""
