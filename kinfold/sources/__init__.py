"""Sources and sinks: Parquet tables, topics, batch logs and keyed tables."""
