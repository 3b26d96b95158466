"""Read-only data quality audits and profiling for incoming data and loaded responses."""
