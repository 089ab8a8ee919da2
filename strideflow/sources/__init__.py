"""Sources and sinks: parquet tables, topic scans and topic/console sinks."""
