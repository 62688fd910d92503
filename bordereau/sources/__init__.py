"""Data mart sources and output sinks: Parquet, CSV, databases and temporary storage."""
