"""Readers and writers: archives, CSV files, the Parquet lake and warehouse tables."""
