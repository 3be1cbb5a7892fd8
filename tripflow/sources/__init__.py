"""Sources and sinks: trip CSV files, Parquet tables and JSON-lines exports."""
