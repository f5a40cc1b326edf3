"""Sources and sinks: raw tables, CSV / JSON lines / Parquet readers and writers."""
