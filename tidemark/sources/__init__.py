"""Sources and sinks: Parquet tables, CSV file contents, API responses, HTTP fetch."""
