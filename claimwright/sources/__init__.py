"""Data sources and sinks: delimited snapshots, Parquet tables and versioned stores."""
