"""Sources and sinks: dumps, tab-separated text, Parquet datasets, partitioned lakes and the warehouse."""
