"""I/O for named tables, datasets partitioned by year and month, CSV files and shared storage."""
